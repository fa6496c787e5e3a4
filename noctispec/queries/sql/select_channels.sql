WITH requests AS (
    SELECT id, unnest(['EEG', 'ECG', 'EMG']) AS channel, unnest([0, 1, 2]) AS request_pos
    FROM (SELECT DISTINCT id FROM channel_headers)
)
SELECT id, channel, request_pos, min(channel_idx) AS channel_idx, count(DISTINCT channel_idx) AS n_matches
FROM requests LEFT JOIN channel_headers USING (id, channel)
GROUP BY id, channel, request_pos
