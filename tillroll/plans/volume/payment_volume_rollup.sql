-- uses: payments
SELECT grain, date_trunc(grain, record_ts) AS period_start,
       coalesce(p.payment_method, 'ALL') AS payment_method,
       count(*) AS payments, count(*) FILTER (is_declined) AS declined,
       coalesce(sum(cents) FILTER (NOT is_declined), 0) AS accepted_amount,
       count(DISTINCT user_id) FILTER (NOT is_declined) AS payers
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM payments) AS p
GROUP BY grain, period_start, ROLLUP (p.payment_method)
