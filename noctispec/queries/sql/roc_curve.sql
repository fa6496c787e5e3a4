-- uses: valid_scores score_steps
WITH points AS (
    SELECT run_id, split, probability AS threshold,
           (sum(negatives) OVER descending)::BIGINT AS fp, (sum(positives) OVER descending)::BIGINT AS tp
    FROM score_steps
    WINDOW descending AS (PARTITION BY run_id, split ORDER BY probability DESC)
    QUALIFY row_number() OVER descending = 1
         OR [negatives, positives] IS DISTINCT FROM lead([negatives, positives]) OVER descending
    UNION ALL
    SELECT DISTINCT run_id, split, NULL, 0, 0 FROM score_steps
)
SELECT run_id, split, row_number() OVER (PARTITION BY run_id, split ORDER BY fp + tp) - 1 AS point_no,
       threshold, fp, tp, fp / nullif(max(fp) OVER curve, 0) AS fpr, tp / nullif(max(tp) OVER curve, 0) AS tpr
FROM points
WINDOW curve AS (PARTITION BY run_id, split)
