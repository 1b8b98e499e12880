-- uses: minute_counts
SELECT payment_method, date_trunc(grain, window_start) AS window_start, grain,
       CAST(sum(tx_count) AS BIGINT) AS tx_count
FROM (
    SELECT *, if(window_start >= date_trunc('hour', max(window_start) OVER ()) - INTERVAL 24 HOUR,
                 'minute', 'hour') AS grain
    FROM minute_counts
)
GROUP BY 1, 2, 3
