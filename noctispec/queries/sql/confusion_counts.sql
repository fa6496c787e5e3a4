-- uses: valid_scores
SELECT run_id, split,
       count(*) FILTER (label = 0 AND prediction = 0) AS tn, count(*) FILTER (label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (label = 1 AND prediction = 0) AS fn, count(*) FILTER (label = 1 AND prediction = 1) AS tp,
       (tn + tp) / count(*) AS accuracy
FROM valid_scores
GROUP BY run_id, split
