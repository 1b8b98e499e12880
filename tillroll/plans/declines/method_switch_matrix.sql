-- uses: payments
SELECT from_method, from_outcome, to_method, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_method, from_outcome) AS transition_share
FROM (
    SELECT payment_method AS from_method, if(is_declined, 'declined', 'accepted') AS from_outcome,
           lead(payment_method) OVER (PARTITION BY user_id ORDER BY record_ts, payment_method, seq)
               AS to_method
    FROM payments
    WHERE user_id IS NOT NULL
)
WHERE to_method IS NOT NULL
GROUP BY 1, 2, 3
