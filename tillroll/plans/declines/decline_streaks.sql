-- uses: payments
WITH ordered AS (
    SELECT *, count(*) FILTER (NOT is_declined) OVER attempts AS accepted_so_far
    FROM payments
    WHERE user_id IS NOT NULL
    WINDOW attempts AS (PARTITION BY user_id ORDER BY record_ts, payment_method, seq)
), streaks AS (
    SELECT user_id, accepted_so_far, count(*) AS declines,
           min(record_ts) AS started_at, max(record_ts) AS ended_at
    FROM ordered
    WHERE is_declined
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT s.user_id,
       CAST(row_number() OVER (PARTITION BY s.user_id ORDER BY s.accepted_so_far) AS INTEGER)
           AS streak_no,
       declines, started_at, ended_at, after.record_ts AS next_accepted_at
FROM streaks AS s
LEFT JOIN (SELECT * FROM ordered WHERE NOT is_declined) AS after
    ON after.user_id = s.user_id AND after.accepted_so_far = s.accepted_so_far + 1
