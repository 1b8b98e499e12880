-- The accepted archived payments, with their method's clock on arrival.
-- uses: payments
SELECT *, coalesce(window_start + INTERVAL 1 MINUTE <= clock_ts, false) AS is_late
FROM (
    SELECT *, max(record_ts) OVER (PARTITION BY payment_method ORDER BY seq
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ts
    FROM payments
    WHERE NOT is_declined
)
