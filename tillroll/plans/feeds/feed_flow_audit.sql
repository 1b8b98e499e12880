-- uses: feed_records, feed_payments
SELECT payment_method, date_trunc('hour', r.record_ts) AS hour_start, count(*) AS received,
       count(*) FILTER (is_declined IS NULL) AS bad,
       count(*) FILTER (is_declined) AS declined,
       count(*) FILTER (NOT is_declined AND NOT is_late) AS counted,
       count(*) FILTER (is_late) AS late
FROM feed_records AS r LEFT JOIN feed_payments USING (payment_method, seq)
GROUP BY ALL
