-- The imports, with their times in UTC.
SELECT * REPLACE (payment_ts AT TIME ZONE 'UTC' AS payment_ts,
                  record_ts AT TIME ZONE 'UTC' AS record_ts)
FROM unified_imports
