-- The readable records of both feeds as unified payments.
-- uses: decoded_records
SELECT *,
       NOT is_declined AND window_start < max(window_start) FILTER (NOT is_declined)
           OVER (PARTITION BY payment_method ORDER BY seq) AS is_late
FROM (
    SELECT seq, record_key, record_ts, document, amount, payment_method, payment_ts,
           document ->> '$.transactionId' AS transaction_id,
           document ->> '$.userId' AS user_id,
           document ->> '$.status' AS status,
           document ->> if(payment_method = 'CARD', '$.cardNumber', '$.upiId')
               AS payment_reference,
           document ->> if(payment_method = 'CARD', '$.cardNetwork', '$.gpayReferenceId')
               AS payment_detail,
           status IS NOT DISTINCT FROM 'FAILED' AS is_declined,
           date_trunc('minute', record_ts) AS window_start
    FROM decoded_records
    WHERE reason IS NULL
)
