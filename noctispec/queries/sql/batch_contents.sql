-- uses: valid_lines
SELECT batch_no, channel, count(*) AS n_rows, count(DISTINCT id) AS n_recordings,
       sum(len(spectrum))::BIGINT AS n_values,
       sum(len([x FOR x IN spectrum IF NOT isfinite(x)]))::BIGINT AS n_not_finite
FROM valid_lines
GROUP BY batch_no, channel
