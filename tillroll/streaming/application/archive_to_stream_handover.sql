-- uses: payments, feed_payments
WITH arrivals AS (
    SELECT false AS is_live, payment_method, seq, amount, window_start, is_declined FROM payments
    UNION ALL
    SELECT true, payment_method, seq, amount, window_start, is_declined FROM feed_payments
), timed AS (
    SELECT *, window_start = max(window_start) OVER (PARTITION BY payment_method
                                                     ORDER BY is_live, seq) AS on_time
    FROM arrivals
    WHERE NOT is_declined
)
SELECT payment_method, coalesce(sum(amount) FILTER (NOT is_live), 0) AS archive_amount,
       sum(amount) AS total_amount, count(*) FILTER (on_time) AS counted,
       count(DISTINCT window_start) FILTER (on_time) AS minutes_counted
FROM timed
GROUP BY ALL
