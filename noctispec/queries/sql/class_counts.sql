-- uses: valid_scores
SELECT run_id, split, count(*) FILTER (label = 0) AS n_negative, count(*) FILTER (label = 1) AS n_positive
FROM valid_scores
GROUP BY ALL
