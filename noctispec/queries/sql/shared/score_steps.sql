score_steps AS (
    SELECT run_id, split, probability,
           count(*) FILTER (label = 0) AS negatives, count(*) FILTER (label = 1) AS positives
    FROM valid_scores
    GROUP BY ALL
)
