-- Every archived payment with just the unified columns.
-- uses: payments
SELECT * EXCLUDE (is_declined, record_date, window_start, cents) FROM payments
