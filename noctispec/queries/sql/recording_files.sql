SELECT path, path[6:-5] AS id,
       try_cast(regexp_extract(split_part(id, '-', 2), '^[0-9]{1,18}$') AS BIGINT) AS subject_id,
       octet_length(content) AS n_bytes
FROM edf_files
WHERE regexp_full_match(path, 'data/[^/]*\.edf')
