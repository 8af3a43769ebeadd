-- uses: marginals
SELECT * FROM marginals
