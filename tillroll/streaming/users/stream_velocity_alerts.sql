-- uses: payments
SELECT payment_method, seq, user_id, record_ts,
       count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(record_ts) RANGE 59999999 PRECEDING)
           AS attempts
FROM payments
WHERE user_id IS NOT NULL
QUALIFY attempts >= 5
