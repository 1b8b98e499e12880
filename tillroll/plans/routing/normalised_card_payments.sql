-- uses: unified
SELECT * FROM unified WHERE payment_method = 'CARD'
