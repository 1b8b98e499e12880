-- uses: accepted
SELECT payment_method, per_mille, len(amounts) AS payments,
       amounts[(per_mille * len(amounts) + 999) // 1000] AS amount
FROM (
    SELECT *, unnest([10, 250, 500, 750, 900, 990, 999]) AS per_mille
    FROM (SELECT payment_method, list(amount ORDER BY amount) AS amounts FROM accepted GROUP BY 1)
)
