-- uses: minute_counts, calls
SELECT request_id, c.payment_method,
       concat('{', string_agg(strftime(window_start, '"%Y-%m-%dT%H:%M:%SZ":') || tx_count, ','
                              ORDER BY window_start), '}') AS windows_json
FROM calls AS c
LEFT JOIN minute_counts AS m
    ON m.payment_method = c.payment_method
    AND window_start BETWEEN requested_at - INTERVAL 10 MINUTE AND requested_at
WHERE endpoint = 'tx-count'
GROUP BY ALL
