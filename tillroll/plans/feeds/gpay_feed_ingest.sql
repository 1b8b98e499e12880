-- uses: feed_payments
SELECT seq, record_key, record_ts, transaction_id, user_id, amount, status,
       payment_reference AS upi_id, document ->> '$.deviceId' AS device_id,
       payment_detail AS gpay_reference_id, payment_ts
FROM feed_payments
WHERE payment_method = 'GPAY'
