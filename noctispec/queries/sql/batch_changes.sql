-- uses: valid_lines
WITH offers AS (
    SELECT batch_no, max(line_no) AS offered,
           max(max(line_no)) OVER (PARTITION BY id, channel ORDER BY batch_no
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS kept
    FROM valid_lines
    GROUP BY batch_no, id, channel
), batches AS (
    SELECT batch_no, count(*) FILTER (line_no NOT IN (SELECT line_no FROM valid_lines)) AS n_rejected
    FROM spectrum_lines
    GROUP BY batch_no
), changes AS (
    SELECT batch_no, count(offered) FILTER (kept IS NULL) AS n_inserted, count(*) FILTER (offered > kept) AS n_updated,
           count(*) FILTER (offered < kept) AS n_stale, n_rejected
    FROM batches LEFT JOIN offers USING (batch_no)
    GROUP BY batch_no, n_rejected
)
SELECT *, (sum(n_inserted) OVER (ORDER BY batch_no))::BIGINT AS n_stored FROM changes
