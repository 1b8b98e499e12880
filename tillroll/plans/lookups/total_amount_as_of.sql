-- uses: accepted, calls
SELECT request_id, requested_at, c.payment_method,
       coalesce(payments, 0) AS payments, coalesce(total_amount, 0) AS total_amount
FROM calls AS c
ASOF LEFT JOIN (
    SELECT payment_method, record_ts,
           count(*) OVER so_far AS payments, sum(amount) OVER so_far AS total_amount
    FROM accepted
    WINDOW so_far AS (PARTITION BY payment_method ORDER BY record_ts)
) AS t ON t.payment_method = c.payment_method AND record_ts <= requested_at
WHERE endpoint = 'total-amount'
