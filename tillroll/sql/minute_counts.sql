-- The counts table of the archive: accepted payments that are not late.
-- uses: accepted
SELECT payment_method, window_start, count(*) AS tx_count
FROM accepted
WHERE NOT is_late
GROUP BY ALL
