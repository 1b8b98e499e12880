-- uses: unified
SELECT * FROM unified
