-- Each GPay user's payments and declines.
SELECT user_id, count(*) AS payments, count(*) FILTER (status = 'FAILED') AS declined
FROM gpay_transactions
WHERE user_id IS NOT NULL
GROUP BY ALL
