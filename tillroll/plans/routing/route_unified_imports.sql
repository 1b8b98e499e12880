-- uses: imports
SELECT unnest(CASE WHEN status = 'FAILED' THEN ['dead_letter']
                   WHEN payment_method IN ('CARD', 'GPAY') THEN ['unified', lower(payment_method)]
                   ELSE ['unified'] END) AS sink_name,
       record_key, record_ts, * EXCLUDE (record_key, record_ts)
FROM imports
