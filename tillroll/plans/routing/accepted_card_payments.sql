-- uses: unified
SELECT * FROM unified WHERE status IS DISTINCT FROM 'FAILED' AND payment_method = 'CARD'
