-- uses: feed_payments
SELECT payment_method, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS tx_count
FROM feed_payments
WHERE NOT is_declined AND NOT is_late
GROUP BY ALL
