-- uses: sample_cells fill_values imputed_holdout_cells
WITH scales AS (
    SELECT feature, avg(x) AS center, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM (SELECT feature, coalesce(finite, fill_value) AS x FROM sample_cells JOIN fill_values USING (feature))
    GROUP BY feature
),
scaled AS (
    SELECT flow_id, feature, (value - center) / spread AS value
    FROM imputed_holdout_cells JOIN scales USING (feature)
)
SELECT * FROM scaled PIVOT (first(value) FOR feature IN ($features) GROUP BY flow_id)
