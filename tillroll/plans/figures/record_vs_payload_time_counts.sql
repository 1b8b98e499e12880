-- uses: accepted
SELECT payment_method, window_start,
       coalesce(by_record_time, 0) AS by_record_time,
       coalesce(by_payload_time, 0) AS by_payload_time,
       coalesce(by_both, 0) AS by_both
FROM (
    SELECT payment_method, window_start, count(*) AS by_record_time,
           count(*) FILTER (date_trunc('minute', payment_ts) = window_start) AS by_both
    FROM accepted
    GROUP BY ALL
)
FULL JOIN (
    SELECT payment_method, date_trunc('minute', payment_ts) AS window_start,
           count(*) AS by_payload_time
    FROM accepted
    WHERE payment_ts IS NOT NULL
    GROUP BY 1, 2
) USING (payment_method, window_start)
