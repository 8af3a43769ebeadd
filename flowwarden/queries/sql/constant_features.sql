-- uses: sample_cells
SELECT feature, count(*) <= 1 AS is_constant
FROM (SELECT DISTINCT feature, value FROM sample_cells)
GROUP BY feature
