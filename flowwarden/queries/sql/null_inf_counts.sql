-- uses: sample_cells
SELECT feature, count(*) FILTER (value IS NULL) AS missing_cells, count(*) FILTER (isinf(value)) AS infinite_cells
FROM sample_cells
GROUP BY feature
HAVING missing_cells + infinite_cells > 0
