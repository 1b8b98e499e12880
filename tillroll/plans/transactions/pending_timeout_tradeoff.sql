-- uses: payments
SELECT payment_method, timeout_minutes, count(*) AS pending,
       count(*) FILTER (decided_at <= since + to_minutes(timeout_minutes)) AS decided_in_time,
       count(*) FILTER (decided_at > since + to_minutes(timeout_minutes)) AS false_alarms,
       count(*) FILTER (decided_at IS NULL) AS never_decided
FROM (
    SELECT payment_method,
           min(record_ts) FILTER (status = 'PENDING') AS since,
           min(record_ts) FILTER (status IN ('SUCCESS', 'FAILED')) AS decided_at,
           unnest([1, 5, 15, 60, 360, 1440]) AS timeout_minutes
    FROM payments
    WHERE transaction_id IS NOT NULL
    GROUP BY payment_method, transaction_id
)
WHERE since IS NOT NULL
GROUP BY payment_method, timeout_minutes
