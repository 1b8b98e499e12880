-- uses: payments
SELECT *
FROM (
    SELECT payment_method, transaction_id, min(record_ts) AS pending_since,
           min(record_ts) + INTERVAL 15 MINUTE AS deadline
    FROM payments
    WHERE status = 'PENDING' AND transaction_id IS NOT NULL
    GROUP BY ALL
) AS pending
WHERE deadline < (SELECT max(record_ts) FROM payments WHERE payment_method = pending.payment_method)
    AND NOT EXISTS (
        SELECT 1
        FROM payments
        WHERE payment_method = pending.payment_method AND transaction_id = pending.transaction_id
            AND status IN ('SUCCESS', 'FAILED') AND record_ts <= deadline
    )
