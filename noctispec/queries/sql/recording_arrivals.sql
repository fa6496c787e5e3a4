SELECT path, starts_with(path, 'data/resent/')::INTEGER AS tick, octet_length(content) AS n_bytes
FROM edf_files
WHERE ends_with(path, '.edf')
