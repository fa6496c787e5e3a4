WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id, channel ORDER BY t) AS row_no
    FROM (SELECT DISTINCT id, channel, t, isfinite(value) AS usable FROM signal_samples)
), fences AS (
    SELECT id, channel, t, row_no FROM numbered WHERE usable
    UNION ALL
    SELECT id, channel, max(t) + 1, max(row_no) + 1 FROM numbered GROUP BY id, channel
)
SELECT id, channel, lag(t, 1, -1) OVER series + 1 AS first_t, t - first_t AS n_missing,
       n_missing - (row_no - lag(row_no, 1, 0) OVER series - 1) AS n_absent
FROM fences
WINDOW series AS (PARTITION BY id, channel ORDER BY t)
QUALIFY n_missing > 0
