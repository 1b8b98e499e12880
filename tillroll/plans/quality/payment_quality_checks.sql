-- uses: payments
SELECT payment_method, check_name, payments, violations
FROM (
    SELECT payment_method, count(*) AS payments,
           count(*) FILTER (coalesce(transaction_id, '') = '') AS missing_id,
           count(*) FILTER (coalesce(user_id, '') = '') AS missing_user,
           count(*) FILTER (coalesce(payment_reference, '') = '') AS missing_reference,
           count(*) FILTER (record_key IS DISTINCT FROM transaction_id) AS key_mismatch,
           count(*) FILTER (coalesce(status, '') NOT IN ('SUCCESS', 'FAILED')) AS unknown_status,
           count(*) FILTER (amount <= 0) AS non_positive_amount,
           count(*) FILTER (payment_ts IS NULL) AS missing_time,
           count(*) FILTER (payment_ts > record_ts) AS future_time
    FROM payments
    GROUP BY ALL
) UNPIVOT (violations FOR check_name IN (COLUMNS(* EXCLUDE (payment_method, payments))))
