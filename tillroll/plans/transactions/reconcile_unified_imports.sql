-- uses: latest_states, imports
SELECT payment_method, transaction_id, i.amount, i.status,
       own.amount AS own_amount, own.status AS own_status,
       CASE WHEN own.seq IS NULL THEN 'unknown'
            WHEN i.amount = own.amount AND i.status IS NOT DISTINCT FROM own.status THEN 'matched'
            WHEN i.amount = own.amount THEN 'status_differs'
            WHEN i.status IS NOT DISTINCT FROM own.status THEN 'amount_differs'
            ELSE 'both_differ' END AS finding
FROM imports AS i LEFT JOIN latest_states AS own USING (payment_method, transaction_id)
