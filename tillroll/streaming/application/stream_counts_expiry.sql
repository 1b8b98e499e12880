-- uses: feed_payments
SELECT payment_method, window_start, count(*) AS tx_count,
       if(window_start < max(max(record_ts)) OVER (PARTITION BY payment_method)
                         - INTERVAL 10 MINUTES, 'history', 'live') AS stored_in
FROM feed_payments
WHERE NOT is_declined AND NOT is_late
GROUP BY payment_method, window_start
