SELECT CAST(record_ts AT TIME ZONE 'UTC' AS DATE) AS record_date,
       CASE WHEN regexp_full_match(expiry_date, '(0[1-9]|1[0-2])/\d\d') IS NOT TRUE
                THEN 'unreadable'
            WHEN '20' || right(expiry_date, 2) || left(expiry_date, 2)
                 < strftime(record_ts AT TIME ZONE 'UTC', '%Y%m') THEN 'expired'
            ELSE 'valid' END AS card_state,
       count(*) AS payments, count(*) FILTER (status = 'FAILED') AS declined,
       coalesce(sum(amount) FILTER (status IS DISTINCT FROM 'FAILED'), 0) AS accepted_amount
FROM card_transactions
GROUP BY ALL
