-- uses: valid_lines
SELECT line_no, nullif(line.id, '') AS id, nullif(line.channel, '') AS channel,
       CASE WHEN spectrum IS NOT NULL THEN 'ok'
            WHEN line.id <> '' AND line.channel <> '' THEN 'bad_value'
            ELSE 'no_key' END AS status,
       spectrum
FROM spectrum_lines line LEFT JOIN valid_lines USING (line_no)
