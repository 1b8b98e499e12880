-- uses: accepted
SELECT payment_method, record_date,
       CAST(row_number() OVER (PARTITION BY payment_method, record_date
                               ORDER BY sum(cents) DESC, user_id) AS INTEGER) AS spend_rank,
       user_id, count(*) AS payments, sum(cents) AS total_amount
FROM accepted
WHERE user_id IS NOT NULL
GROUP BY payment_method, record_date, user_id
QUALIFY spend_rank <= 10
