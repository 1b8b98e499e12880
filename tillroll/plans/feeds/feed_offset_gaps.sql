-- uses: feed_records
SELECT payment_method, topic_partition,
       lag(topic_offset) OVER offsets + 1 AS first_missing,
       topic_offset - 1 AS last_missing,
       topic_offset - lag(topic_offset) OVER offsets - 1 AS missing_records,
       lag(record_ts) OVER offsets AS before_ts,
       record_ts AS after_ts
FROM feed_records
WINDOW offsets AS (PARTITION BY payment_method, topic_partition ORDER BY topic_offset)
QUALIFY missing_records > 0
