latest_lines AS (
    SELECT id, channel, line_no, count(*) OVER (PARTITION BY id, channel) AS n_lines, spectrum
    FROM valid_lines
    QUALIFY line_no = max(line_no) OVER (PARTITION BY id, channel)
)
