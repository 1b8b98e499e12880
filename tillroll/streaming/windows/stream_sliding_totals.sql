-- uses: accepted
SELECT payment_method, start AS window_start, start + INTERVAL 10 MINUTE AS window_end,
       count(*) AS tx_count, sum(cents) AS total_amount
FROM (SELECT *, window_start - to_minutes(unnest(range(10))) AS start FROM accepted)
GROUP BY payment_method, start
