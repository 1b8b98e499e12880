-- uses: feed_payments
SELECT payment_method, sum(amount) AS total_amount
FROM feed_payments
WHERE NOT is_declined
GROUP BY ALL
