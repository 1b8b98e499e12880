-- uses: feed_records
SELECT payment_method, topic_partition, count(*) AS records,
       count(DISTINCT record_key) AS distinct_keys, max(alike) AS busiest_key_records,
       count(*) FILTER (record_key IS NULL) AS keyless_records,
       count(record_key) FILTER (partitions > 1) AS split_key_records
FROM (
    SELECT *,
           count(record_key) OVER (PARTITION BY payment_method, topic_partition, record_key)
               AS alike,
           count(DISTINCT topic_partition) OVER (PARTITION BY payment_method, record_key)
               AS partitions
    FROM feed_records
)
GROUP BY ALL
