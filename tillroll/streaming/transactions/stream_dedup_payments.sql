-- uses: payments
SELECT payment_method, seq, transaction_id, user_id, amount, status, record_ts
FROM payments
QUALIFY transaction_id IS NULL
    OR seq = min(seq) OVER (PARTITION BY payment_method, transaction_id, status)
