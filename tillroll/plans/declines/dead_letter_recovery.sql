-- uses: payments, accepted
SELECT d.payment_method, d.seq, d.transaction_id, d.user_id, d.amount,
       a.payment_method AS recovered_method, a.seq AS recovered_seq, a.record_ts AS recovered_ts
FROM (SELECT * FROM payments WHERE is_declined) AS d
LEFT JOIN accepted AS a
    ON a.user_id = d.user_id AND a.amount = d.amount
    AND a.record_ts > d.record_ts AND a.record_ts <= d.record_ts + INTERVAL 10 MINUTE
QUALIFY row_number() OVER (PARTITION BY d.payment_method, d.seq
                           ORDER BY a.record_ts, a.payment_method, a.seq) = 1
