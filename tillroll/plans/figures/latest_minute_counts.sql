-- uses: accepted, minute_counts
SELECT payment_method, strftime(window_start, '%Y-%m-%dT%H:%M:%SZ') AS window_start_iso, tx_count
FROM minute_counts
WHERE window_start >= (SELECT max(record_ts) FROM accepted) - INTERVAL 10 MINUTE
