-- uses: payments
SELECT *, declined / payments AS decline_rate
FROM (
    SELECT payment_method, time_bucket(INTERVAL 10 MINUTE, record_ts) AS window_start,
           count(*) AS payments, count(*) FILTER (is_declined) AS declined
    FROM payments
    GROUP BY 1, 2
)
WHERE payments >= 5 AND 5 * declined > 2 * payments
