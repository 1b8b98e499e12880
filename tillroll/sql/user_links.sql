-- Every pair of different GPay users who have a device or a wallet in common.
WITH uses AS (
    SELECT user_id, 'device' AS kind, device_id AS identifier FROM gpay_transactions
    UNION
    SELECT user_id, 'wallet', upi_id FROM gpay_transactions
)
SELECT DISTINCT a.user_id, b.user_id AS linked_user
FROM uses AS a JOIN uses AS b USING (kind, identifier)
WHERE identifier <> '' AND a.user_id <> b.user_id
