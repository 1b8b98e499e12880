-- uses: feed_records, feed_payments
SELECT run_stage, payment_method, count(*) AS unified_rows, sum(amount) AS total_amount,
       count(*) FILTER (NOT is_late) AS counted
FROM (SELECT *, unnest(['stopped', 'resumed', 'replayed']) AS run_stage FROM feed_payments)
JOIN (SELECT payment_method, min(seq) AS first_seq, max(seq) AS last_seq
      FROM feed_records
      GROUP BY ALL) USING (payment_method)
WHERE NOT is_declined AND (run_stage <> 'stopped' OR seq - first_seq <= last_seq - seq)
GROUP BY ALL
