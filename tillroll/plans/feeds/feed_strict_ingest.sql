-- uses: decoded_records
SELECT payment_method, topic_partition, halt_offset,
       count(*) FILTER (halt_offset IS NULL OR topic_offset < halt_offset) AS consumed,
       count(*) FILTER (topic_offset >= halt_offset) AS held_back
FROM (
    SELECT *, min(topic_offset) FILTER (reason IS NOT NULL)
                  OVER (PARTITION BY payment_method, topic_partition) AS halt_offset
    FROM decoded_records
)
GROUP BY ALL
