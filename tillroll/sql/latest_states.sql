-- The newest archived record of each transaction.
-- uses: payments
SELECT *, count(*) OVER (PARTITION BY payment_method, transaction_id) AS records_seen
FROM payments
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY payment_method, transaction_id
                           ORDER BY record_ts DESC, seq DESC) = 1
