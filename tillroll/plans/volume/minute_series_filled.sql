-- uses: accepted
WITH grid AS (
    SELECT payment_method,
           unnest(range(record_date, record_date + 1, INTERVAL 1 MINUTE)) AS window_start
    FROM (SELECT DISTINCT payment_method, record_date FROM accepted)
)
SELECT payment_method, window_start, count(seq) AS tx_count,
       CAST(sum(count(seq)) OVER (PARTITION BY payment_method ORDER BY window_start
                                  RANGE INTERVAL 9 MINUTE PRECEDING) AS BIGINT) AS trailing_count
FROM grid LEFT JOIN accepted USING (payment_method, window_start)
GROUP BY payment_method, window_start
