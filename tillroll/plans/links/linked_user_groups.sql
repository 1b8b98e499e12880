-- uses: gpay_users, user_links
WITH RECURSIVE reach (user_id, member) AS (
    SELECT user_id, user_id FROM gpay_users
    UNION
    SELECT reach.user_id, linked_user FROM reach JOIN user_links ON user_links.user_id = member
)
SELECT user_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
