-- Every archived payment in unified form, with the figures that most reports derive from it.
SELECT *,
       status IS NOT DISTINCT FROM 'FAILED' AS is_declined,
       CAST(record_ts AS DATE) AS record_date,
       date_trunc('minute', record_ts) AS window_start,
       CAST(round(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DECIMAL(38, 2)) AS cents
FROM (
    SELECT seq, record_key, record_ts AT TIME ZONE 'UTC' AS record_ts, transaction_id, user_id,
           amount, status, 'CARD' AS payment_method, card_number AS payment_reference,
           card_network AS payment_detail, payment_ts AT TIME ZONE 'UTC' AS payment_ts
    FROM card_transactions
    UNION ALL
    SELECT seq, record_key, record_ts AT TIME ZONE 'UTC', transaction_id, user_id,
           amount, status, 'GPAY', upi_id, gpay_reference_id, payment_ts AT TIME ZONE 'UTC'
    FROM gpay_transactions
)
