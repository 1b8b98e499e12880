-- uses: accepted, calls
SELECT request_id, payment_method, window_start, count(*) AS tx_count
FROM calls JOIN accepted USING (payment_method)
WHERE endpoint = 'tx-count' AND NOT is_late AND record_ts <= requested_at
    AND window_start >= requested_at - INTERVAL 10 MINUTE
GROUP BY ALL
