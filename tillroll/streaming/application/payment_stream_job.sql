-- uses: feed_payments
SELECT output_name, payment_method,
       CASE WHEN output_name <> 'totals' THEN count(*) END AS payments,
       CASE WHEN output_name <> 'minute_counts' THEN sum(amount) END AS total_amount
FROM (
    SELECT *, unnest(if(is_declined, ['dead_letter'],
                        ['unified', lower(payment_method), 'totals', 'minute_counts']))
                  AS output_name
    FROM feed_payments
)
WHERE NOT (output_name = 'minute_counts' AND is_late)
GROUP BY output_name, payment_method
