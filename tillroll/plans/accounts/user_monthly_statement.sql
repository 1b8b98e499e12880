-- uses: payments
SELECT *, sum(card_amount + gpay_amount) OVER (PARTITION BY user_id ORDER BY month_start)
              AS amount_to_date
FROM (
    SELECT user_id, CAST(date_trunc('month', record_ts) AS DATE) AS month_start,
           count(*) FILTER (NOT is_declined) AS accepted, count(*) FILTER (is_declined) AS declined,
           sum(if(NOT is_declined AND payment_method = 'CARD', cents, 0)) AS card_amount,
           sum(if(NOT is_declined AND payment_method = 'GPAY', cents, 0)) AS gpay_amount
    FROM payments
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
