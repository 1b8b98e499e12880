-- uses: decoded_records
SELECT payment_method,
       count(*) FILTER (is_recovered) AS recovered,
       count(*) FILTER (NOT is_payment) AS still_quarantined,
       count(*) FILTER (is_payment AND NOT is_accepted) AS dead_letters,
       count(*) FILTER (is_accepted) AS unified_rows,
       coalesce(sum(amount) FILTER (is_accepted), 0) AS total_amount,
       count(*) FILTER (is_accepted AND minute = newest_minute) AS counted
FROM (
    SELECT *, max(minute) FILTER (is_accepted)
                  OVER (PARTITION BY payment_method ORDER BY is_recovered, seq) AS newest_minute
    FROM (
        SELECT payment_method, seq, amount, date_trunc('minute', record_ts) AS minute,
               reason IS NOT DISTINCT FROM 'bad_timestamp' AS is_recovered,
               reason IS NULL OR is_recovered AS is_payment,
               is_payment AND (document ->> '$.status') IS DISTINCT FROM 'FAILED' AS is_accepted
        FROM decoded_records
    )
)
GROUP BY ALL
