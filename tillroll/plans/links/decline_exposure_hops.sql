-- uses: gpay_users, user_links
WITH RECURSIVE reached (user_id, hops, nearest_flagged) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM gpay_users WHERE payments >= 5 AND 2 * declined > payments
    UNION ALL
    SELECT linked_user, min(hops) + 1, min(nearest_flagged)
    FROM reached JOIN user_links USING (user_id)
    WHERE linked_user NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY linked_user
)
SELECT * FROM reached
