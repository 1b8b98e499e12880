-- uses: latest_states
SELECT payment_method, transaction_id, seq, user_id, amount, status, record_ts, records_seen
FROM latest_states
