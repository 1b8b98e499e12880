-- uses: minute_counts
SELECT payment_method, window_start, window_start + INTERVAL 1 MINUTE AS window_end, tx_count
FROM minute_counts
