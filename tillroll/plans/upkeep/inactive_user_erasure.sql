-- uses: payments
SELECT unnest(if(status IS NOT DISTINCT FROM 'FAILED',
                 ['dead_letter'], ['unified', lower(payment_method)])) AS sink_name,
       payment_method, seq, record_ts, transaction_id,
       if(is_inactive, NULL, user_id) AS user_id, amount, status,
       if(is_inactive, NULL, payment_reference) AS payment_reference,
       if(is_inactive, NULL, payment_detail) AS payment_detail
FROM (
    SELECT *, user_id IS NOT NULL AND max(record_ts) OVER (PARTITION BY user_id)
                  < max(record_ts) OVER () - INTERVAL 7 DAYS AS is_inactive
    FROM payments
)
