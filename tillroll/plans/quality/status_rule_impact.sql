-- uses: payments
SELECT payment_method, status,
       CASE status WHEN 'FAILED' THEN 'dead_letter' WHEN 'SUCCESS' THEN 'confirmed'
                   ELSE 'accepted_by_default' END AS treatment,
       count(*) AS payments, sum(amount) AS total_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY payment_method) AS payment_share
FROM payments
GROUP BY payment_method, status
