-- Each logged lookup call once.
SELECT DISTINCT request_id, endpoint, requested_at AT TIME ZONE 'UTC' AS requested_at,
       upper(requested_method) AS payment_method
FROM lookup_requests
