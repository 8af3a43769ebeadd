-- uses: imputed_holdout_cells
SELECT * FROM imputed_holdout_cells PIVOT (first(value) FOR feature IN ($features) GROUP BY flow_id)
