-- uses: payments
SELECT *, (SELECT count(*)
           FROM payments AS other
           WHERE other.payment_method <> gaps.payment_method
               AND other.record_ts > gap_start AND other.record_ts < gap_end)
              AS other_method_payments
FROM (
    SELECT payment_method,
           lag(record_ts) OVER (PARTITION BY payment_method ORDER BY record_ts) AS gap_start,
           record_ts AS gap_end
    FROM payments
    QUALIFY gap_end > gap_start + INTERVAL 5 MINUTE
) AS gaps
