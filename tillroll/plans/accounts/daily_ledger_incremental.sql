-- uses: payments
SELECT payment_method, record_date,
       count(*) FILTER (NOT is_declined) AS accepted, count(*) FILTER (is_declined) AS declined,
       coalesce(sum(cents) FILTER (NOT is_declined), 0) AS accepted_amount,
       coalesce(sum(cents) FILTER (is_declined), 0) AS declined_amount
FROM payments
GROUP BY ALL
