valid_lines AS (
    SELECT line_no, batch_no, id, channel, try_cast(string_split(value, ',') AS DOUBLE[]) AS spectrum
    FROM spectrum_lines
    WHERE id <> '' AND channel <> ''
      AND regexp_full_match(',' || value, '(,([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity))+')
)
