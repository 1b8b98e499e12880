-- uses: feed_payments
SELECT unnest(if(is_declined, ['dead_letter'], ['unified', lower(payment_method)])) AS sink_name,
       seq, record_key, record_ts, transaction_id, user_id, amount, status,
       payment_method, payment_reference, payment_detail, payment_ts
FROM feed_payments
