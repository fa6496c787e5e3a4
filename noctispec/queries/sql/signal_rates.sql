SELECT DISTINCT id, channel_idx, channel,
       if(samples_per_record > 0 AND record_seconds > 0 AND isfinite(record_seconds),
          samples_per_record / record_seconds, NULL) AS header_hz,
       nominal_rates.rate_hz AS nominal_hz,
       coalesce(nominal_hz, header_hz) AS rate_hz
FROM channel_headers LEFT JOIN nominal_rates USING (channel)
