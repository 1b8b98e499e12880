-- uses: payments, accepted
SELECT output_name, payment_method, record_date, count(*) AS payments, sum(amount) AS total_amount
FROM (
    SELECT *, unnest(if(is_declined, ['dead_letter'], ['unified', lower(payment_method)]))
                  AS output_name
    FROM payments
)
GROUP BY ALL
UNION ALL
SELECT 'totals', payment_method, max(record_date), NULL, sum(amount)
FROM accepted
GROUP BY payment_method
UNION ALL
SELECT 'minute_counts', payment_method, record_date, count(*), NULL
FROM accepted
WHERE NOT is_late
GROUP BY payment_method, record_date
