-- uses: unified
SELECT * FROM unified WHERE status = 'FAILED'
