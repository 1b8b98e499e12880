-- Every raw record of both feeds; document is its payload if that is a JSON object.
SELECT * REPLACE (record_ts AT TIME ZONE 'UTC' AS record_ts),
       CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END
           AS document
FROM (
    SELECT 'CARD' AS payment_method, * FROM card_feed
    UNION ALL
    SELECT 'GPAY', * FROM gpay_feed
)
