-- uses: valid_scores
SELECT run_id, split, count(*) AS n, count(*) FILTER (label = prediction) AS n_correct, n_correct / n AS accuracy
FROM valid_scores
GROUP BY run_id, split
