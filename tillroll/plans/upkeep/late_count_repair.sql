-- uses: accepted
SELECT *, CASE count_before WHEN 0 THEN 'inserted' WHEN tx_count THEN 'kept' ELSE 'updated' END
              AS merge_action
FROM (
    SELECT payment_method, window_start,
           count(*) FILTER (NOT is_late) AS count_before, count(*) AS tx_count
    FROM accepted
    GROUP BY ALL
)
