-- uses: accepted
SELECT payment_method, seq, transaction_id, user_id, amount, record_ts,
       lag(transaction_id) OVER charges AS previous_transaction_id,
       lag(record_ts) OVER charges AS previous_ts
FROM (
    SELECT *
    FROM accepted
    WHERE amount > 0 AND transaction_id IS NOT NULL AND user_id IS NOT NULL
        AND payment_reference IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY payment_method, transaction_id)
)
WINDOW charges AS (PARTITION BY payment_method, user_id, payment_reference, amount
                   ORDER BY record_ts, seq)
QUALIFY previous_ts >= record_ts - INTERVAL 60 SECOND
