-- The words of each document that lie in 13 consecutive words which an earlier document also has.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word FROM split
), windows AS (
    SELECT doc_id, place AS start, string_agg(word, ' ') OVER onward AS phrase
    FROM placed
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER onward = 13
), repeats AS (
    SELECT doc_id, start FROM windows QUALIFY min(doc_id) OVER (PARTITION BY phrase) < doc_id
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 13)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM placed ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
