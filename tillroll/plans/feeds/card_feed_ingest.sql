-- uses: feed_payments
SELECT seq, record_key, record_ts, transaction_id, user_id, amount, status,
       payment_reference AS card_number, document ->> '$.cardHolderName' AS card_holder_name,
       payment_detail AS card_network, document ->> '$.expiryDate' AS expiry_date, payment_ts
FROM feed_payments
WHERE payment_method = 'CARD'
