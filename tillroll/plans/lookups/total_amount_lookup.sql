-- uses: accepted, calls
SELECT request_id, payment_method, coalesce(total_amount, 0) AS total_amount
FROM calls
LEFT JOIN (SELECT payment_method, sum(amount) AS total_amount FROM accepted GROUP BY ALL)
    USING (payment_method)
WHERE endpoint = 'total-amount'
