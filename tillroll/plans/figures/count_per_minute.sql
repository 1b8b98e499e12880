-- uses: accepted
SELECT payment_method, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS tx_count
FROM accepted
GROUP BY ALL
