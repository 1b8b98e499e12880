-- uses: accepted
SELECT payment_method, seq, amount,
       sum(amount) OVER (PARTITION BY payment_method ORDER BY seq) AS total_amount,
       window_start,
       CASE WHEN NOT is_late
            THEN count(*) OVER (PARTITION BY payment_method, window_start ORDER BY seq)
       END AS tx_count
FROM accepted
