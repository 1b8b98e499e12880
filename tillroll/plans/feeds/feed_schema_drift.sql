-- uses: feed_records
SELECT payment_method, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS payloads, min(record_ts) AS first_seen, max(record_ts) AS last_seen,
       field_name IN ('transactionId', 'userId', 'amount', 'status', 'timestamp')
           OR if(payment_method = 'CARD',
                 field_name IN ('cardNumber', 'cardHolderName', 'cardNetwork', 'expiryDate'),
                 field_name IN ('upiId', 'deviceId', 'gpayReferenceId')) AS in_schema
FROM (
    SELECT payment_method, seq, record_ts, field.key AS field_name,
           arg_max(field.type, field.id) AS kind
    FROM feed_records, LATERAL json_each(document) AS field
    GROUP BY ALL
)
GROUP BY ALL
