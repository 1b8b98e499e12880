-- uses: accepted
SELECT payment_method, seq, transaction_id, amount, record_ts,
       window_start + INTERVAL 1 MINUTE AS window_end, clock_ts
FROM accepted
WHERE is_late
