-- uses: decoded_records
SELECT payment_method, seq, topic_partition, topic_offset, record_key, record_ts, payload, reason
FROM decoded_records
WHERE reason IS NOT NULL
