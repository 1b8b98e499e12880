-- uses: latest_states
SELECT payment_method, record_date,
       CASE status WHEN 'SUCCESS' THEN 'settled' WHEN 'PENDING' THEN 'pending'
                   WHEN 'REVERSED' THEN 'reversed' WHEN 'FAILED' THEN 'declined'
                   ELSE 'unclear' END AS standing,
       count(*) AS transactions, CAST(sum(records_seen) AS BIGINT) AS records_seen,
       sum(cents) AS total_amount
FROM (FROM latest_states UNION ALL SELECT *, 1 FROM payments WHERE transaction_id IS NULL)
GROUP BY ALL
