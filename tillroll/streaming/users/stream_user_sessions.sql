-- uses: payments
WITH paused AS (
    SELECT *, record_ts > lag(record_ts) OVER (PARTITION BY user_id ORDER BY record_ts)
                          + INTERVAL 30 MINUTE AS after_pause
    FROM payments
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY record_ts)
                  AS session_no
    FROM paused
)
SELECT user_id, min(record_ts) AS session_start, max(record_ts) AS last_ts, count(*) AS payments,
       count(*) FILTER (is_declined) AS declined,
       count(*) FILTER (payment_method = 'CARD') AS card_payments
FROM numbered
GROUP BY user_id, session_no
