-- uses: payments
WITH changes AS (
    SELECT *, row_number() OVER records = 1 OR status IS DISTINCT FROM lag(status) OVER records
                  AS is_change
    FROM payments
    WHERE transaction_id IS NOT NULL
    WINDOW records AS (PARTITION BY payment_method, transaction_id ORDER BY record_ts, seq)
), numbered AS (
    SELECT *, CAST(count(*) FILTER (is_change) OVER records AS INTEGER) AS version_no
    FROM changes
    WINDOW records AS (PARTITION BY payment_method, transaction_id ORDER BY record_ts, seq)
)
SELECT payment_method, transaction_id, version_no, status, min(record_ts) AS valid_from,
       lead(min(record_ts)) OVER (PARTITION BY payment_method, transaction_id ORDER BY version_no)
           AS valid_to,
       count(*) AS records_seen
FROM numbered
GROUP BY 1, 2, 3, 4
