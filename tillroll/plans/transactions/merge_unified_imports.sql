-- uses: latest_states, imports
WITH offered AS (
    SELECT *
    FROM imports
    WHERE payment_method IS NOT NULL AND transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payment_method, transaction_id
                               ORDER BY record_ts DESC, amount DESC, status DESC NULLS LAST) = 1
), decided AS (
    SELECT payment_method, transaction_id,
           CASE WHEN own.record_ts IS NULL THEN 'inserted'
                WHEN offered.record_ts > own.record_ts THEN 'updated'
                ELSE 'kept' END AS merge_action,
           if(merge_action = 'kept', own.amount, offered.amount) AS amount,
           if(merge_action = 'kept', own.status, offered.status) AS status,
           if(merge_action = 'kept', own.record_ts, offered.record_ts) AS record_ts
    FROM latest_states AS own FULL JOIN offered USING (payment_method, transaction_id)
)
SELECT * EXCLUDE (merge_action), merge_action FROM decided
