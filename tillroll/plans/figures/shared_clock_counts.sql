-- uses: accepted
SELECT payment_method, window_start, count(*) AS by_own_clock,
       count(*) FILTER (open_minute IS NULL OR window_start >= open_minute) AS by_shared_clock
FROM (
    SELECT *, max(window_start) OVER (ORDER BY seq RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
                  AS open_minute
    FROM accepted
)
WHERE NOT is_late
GROUP BY ALL
