-- The words of each document that lie in ten consecutive words of a benchmark item, or in all of a shorter one.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, item_id, text FROM benchmark
), split AS (
    SELECT doc_id, item_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), sizes AS (
    SELECT list(DISTINCT least(len(words), 10)) AS sizes FROM split WHERE item_id IS NOT NULL AND len(words) > 0
), sized AS (
    SELECT *, unnest(if(item_id IS NULL, (SELECT sizes FROM sizes), [least(len(words), 10)])) AS size
    FROM split
    WHERE len(words) > 0
), windows AS (
    SELECT doc_id, item_id, size,
           unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS phrase
    FROM sized
), hits AS (
    SELECT d.doc_id, b.item_id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS place
    FROM windows d JOIN windows b USING (phrase)
    WHERE d.doc_id IS NOT NULL AND b.item_id IS NOT NULL
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN found USING (doc_id)
WHERE doc_id IS NOT NULL
