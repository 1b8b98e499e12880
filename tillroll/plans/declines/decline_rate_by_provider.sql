-- uses: payments
SELECT payment_method, coalesce(nullif(upper(trim(name, ' ')), ''), 'UNKNOWN') AS provider,
       date_trunc('hour', record_ts) AS hour_start,
       count(*) AS payments, count(*) FILTER (is_declined) AS declined,
       count(*) FILTER (is_declined) / count(*) AS decline_rate
FROM (
    SELECT *, if(payment_method = 'CARD', payment_detail,
                 regexp_extract(payment_reference, '@([^@]*)$', 1)) AS name
    FROM payments
)
GROUP BY ALL
