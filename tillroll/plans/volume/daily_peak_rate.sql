-- uses: payments
SELECT payment_method, record_date, peak_count, record_ts AS peak_ts
FROM (
    SELECT *, count(*) OVER (PARTITION BY payment_method ORDER BY epoch_us(record_ts)
                             RANGE 59999999 PRECEDING) AS peak_count
    FROM payments
)
QUALIFY row_number() OVER (PARTITION BY payment_method, record_date
                           ORDER BY peak_count DESC, record_ts) = 1
