-- uses: payments
SELECT seq, transaction_id, user_id, amount, status, payment_method,
       masked AS payment_reference, payment_detail, payment_ts,
       masked IS DISTINCT FROM number AS was_exposed
FROM (
    SELECT * EXCLUDE (payment_reference), payment_reference AS number,
           regexp_extract(number, '(\d\D*){0,4}$') AS tail,
           regexp_replace(left(number, length(number) - length(tail)), '\d', 'X', 'g') || tail
               AS masked
    FROM payments
    WHERE payment_method = 'CARD'
)
