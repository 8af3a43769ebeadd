SELECT
    feature,
    count(*) AS n_rows,
    count(*) FILTER (value IS NULL OR isnan(value)) AS missing_cells,
    count(*) FILTER (isinf(value)) AS infinite_cells,
    (missing_cells + infinite_cells) / n_rows AS imputed_share
FROM live_flows UNPIVOT INCLUDE NULLS (value FOR feature IN ($features))
GROUP BY feature
