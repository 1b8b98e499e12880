-- uses: accepted
SELECT user_id, payment_method, count(*) AS payments, sum(cents) AS total_amount,
       max(record_ts) AS last_record_ts
FROM accepted
WHERE user_id IS NOT NULL
GROUP BY ALL
