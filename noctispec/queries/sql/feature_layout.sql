-- uses: valid_lines latest_lines
SELECT channel, len(spectrum)::INTEGER AS resolution, count(*) AS n_recordings,
       bool_or(id = (SELECT arg_min(id, line_no) FROM valid_lines)) AS in_first
FROM latest_lines
GROUP BY channel, resolution
