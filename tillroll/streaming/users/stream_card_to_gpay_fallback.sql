-- uses: payments, accepted
SELECT card.seq, user_id, amount, card.record_ts,
       count(*) AS gpay_matches, min(gpay.record_ts) AS first_gpay_ts
FROM payments AS card JOIN accepted AS gpay USING (user_id, amount)
WHERE card.payment_method = 'CARD' AND card.is_declined AND gpay.payment_method = 'GPAY'
    AND gpay.record_ts BETWEEN card.record_ts AND card.record_ts + INTERVAL 10 MINUTE
GROUP BY ALL
