-- uses: accepted
SELECT payment_method, record_date, count(*) AS accepted, sum(amount) AS total_amount,
       count(*) FILTER (is_repeat) AS repeats,
       coalesce(sum(amount) FILTER (is_repeat), 0) AS repeat_amount
FROM (
    SELECT *, transaction_id IS NOT NULL
                  AND seq > min(seq) OVER (PARTITION BY payment_method, transaction_id) AS is_repeat
    FROM accepted
)
GROUP BY ALL
