-- uses: marginal_winners
SELECT * FROM marginal_winners
