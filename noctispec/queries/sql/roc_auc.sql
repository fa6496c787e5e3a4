-- uses: valid_scores
WITH ranked AS (
    SELECT run_id, split, label,
           rank() OVER (PARTITION BY run_id, split ORDER BY probability)
               + (count(*) OVER (PARTITION BY run_id, split, probability) - 1) / 2 AS mid_rank
    FROM valid_scores
)
SELECT run_id, split, count(*) AS n,
       (sum(label * mid_rank) - sum(label) * (sum(label) + 1) / 2) / nullif(sum(label) * sum(1 - label), 0) AS auc
FROM ranked
GROUP BY run_id, split
