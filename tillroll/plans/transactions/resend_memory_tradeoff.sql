-- uses: payments
SELECT payment_method, memory_minutes, count(*) AS resends,
       count(*) FILTER (original_minute + to_minutes(1 + memory_minutes) <= clock_ts) AS missed
FROM (
    SELECT *, unnest([1, 5, 15, 60, 360, 1440]) AS memory_minutes
    FROM (
        SELECT payment_method, transaction_id,
               row_number() OVER copies AS copy_no,
               date_trunc('minute', first_value(record_ts) OVER copies) AS original_minute,
               max(record_ts) OVER earlier AS clock_ts
        FROM payments
        WINDOW copies AS (PARTITION BY payment_method, transaction_id, status ORDER BY seq),
               earlier AS (PARTITION BY payment_method ORDER BY seq
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    WHERE transaction_id IS NOT NULL AND copy_no > 1
)
GROUP BY payment_method, memory_minutes
