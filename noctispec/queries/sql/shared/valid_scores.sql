valid_scores AS (
    SELECT run_id, lower(split) AS split, label::INTEGER AS label, probability,
           (probability > 0.5)::INTEGER AS prediction
    FROM risk_scores
    WHERE label IN (0, 1) AND probability BETWEEN 0 AND 1 AND lower(split) IN ('train', 'test')
)
