-- uses: accepted
SELECT *, dropped / accepted AS dropped_share
FROM (
    SELECT payment_method, grace_seconds, count(*) AS accepted,
           count(*) FILTER (window_start + to_seconds(60 + grace_seconds) <= clock_ts) AS dropped
    FROM (SELECT *, unnest([0, 5, 30, 60, 300, 3600, 86400]) AS grace_seconds FROM accepted)
    GROUP BY ALL
)
