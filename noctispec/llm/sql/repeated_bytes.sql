-- The bytes of each document that lie in a 100-byte string which also starts earlier. A byte is two hex digits.
WITH docs AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, strlen(digits) // 2 AS n_bytes FROM documents
),
pages AS (
    SELECT doc_id, page, substring(digits, 2 * page + 1, 2 * 299) AS digits
    FROM (SELECT *, unnest(range(0, n_bytes - 99, 200)) AS page FROM docs)
),
strings AS (
    SELECT doc_id, page + i AS start, md5_number(substring(digits, 2 * i + 1, 200)) AS digest
    FROM (SELECT *, unnest(range(strlen(digits) // 2 - 99)) AS i FROM pages)
),
repeats AS (
    SELECT doc_id, start FROM strings
    WHERE digest IN (SELECT digest FROM strings GROUP BY digest HAVING count(*) > 1)
    QUALIFY row_number() OVER (PARTITION BY digest ORDER BY doc_id, start) > 1
),
spans AS (
    SELECT doc_id, list(start ORDER BY start) FILTER (opens) AS starts,
           list(start + 100 ORDER BY start) FILTER (closes) AS ends
    FROM (
        SELECT *, coalesce(start - lag(start) OVER own > 100, true) AS opens,
               coalesce(lead(start) OVER own - start > 100, true) AS closes
        FROM repeats WINDOW own AS (PARTITION BY doc_id ORDER BY start)
    )
    GROUP BY doc_id
),
gaps AS (
    SELECT doc_id, n_bytes, digits, unnest([0] || coalesce(ends, [])) AS start,
           unnest(coalesce(starts, []) || [n_bytes]) AS stop
    FROM docs LEFT JOIN spans USING (doc_id)
)
SELECT doc_id, n_bytes, (n_bytes - sum(stop - start))::BIGINT AS n_removed, count(*) - 1 AS n_spans,
       sha256(unhex(string_agg(substring(digits, 2 * start + 1, 2 * (stop - start)), '' ORDER BY start))) AS kept_sha256
FROM gaps
GROUP BY doc_id, n_bytes
