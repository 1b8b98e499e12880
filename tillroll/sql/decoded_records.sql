-- Every raw record with its amount and time, or the reason why it is bad.
-- uses: feed_records
SELECT *,
       CASE WHEN payload IS NULL OR regexp_full_match(payload, '[ \t\r\n]*') THEN 'empty'
            WHEN document IS NULL THEN 'not_object'
            WHEN amount IS NULL OR NOT isfinite(amount) THEN 'bad_amount'
            WHEN time_text IS NOT NULL AND payment_ts IS NULL THEN 'bad_timestamp'
       END AS reason
FROM (
    SELECT *,
           document ->> '$.timestamp' AS time_text,
           CASE WHEN json_exists(document, '$.amount')
                THEN TRY_CAST(document ->> '$.amount' AS DOUBLE) ELSE 0 END AS amount,
           CASE WHEN json_type(document, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN make_timestamp(CAST(time_text AS BIGINT) * 1000000)
                WHEN regexp_full_match(time_text, '[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)')
                THEN TRY_CAST(regexp_replace(time_text, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ)
                     AT TIME ZONE 'UTC'
           END AS payment_ts
    FROM feed_records
)
