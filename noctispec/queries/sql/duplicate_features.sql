-- uses: valid_lines latest_lines feature_rows outcomes members
WITH feature_columns AS (
    SELECT pos, list(x ORDER BY id, outcome_line) AS feature
    FROM (SELECT id, outcome_line, unnest(range(750))::INTEGER AS pos, unnest(features) AS x FROM members)
    GROUP BY pos
)
SELECT unnest(list(pos)) AS pos, min(pos) AS first_pos, count(*)::INTEGER AS n_identical
FROM feature_columns
GROUP BY feature
