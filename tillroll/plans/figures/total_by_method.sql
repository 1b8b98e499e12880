-- uses: accepted
SELECT payment_method, sum(amount) AS total_amount FROM accepted GROUP BY ALL
