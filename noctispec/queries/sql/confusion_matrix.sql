-- uses: valid_scores
WITH cells AS (
    SELECT run_id, split, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS prediction
    FROM (SELECT DISTINCT run_id, split FROM valid_scores)
), counted AS (
    SELECT run_id, split, label, prediction, count(probability) AS n
    FROM cells LEFT JOIN valid_scores USING (run_id, split, label, prediction)
    GROUP BY ALL
)
SELECT run_id, split, label, prediction, if(label = 1, 'with CVD', 'without CVD') AS class_name, n,
       n / greatest(1, sum(n) OVER (PARTITION BY run_id, split, label)) AS rate
FROM counted
