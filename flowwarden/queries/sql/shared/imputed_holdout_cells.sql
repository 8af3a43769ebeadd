-- uses: fill_values
SELECT flow_id, feature, CASE WHEN isfinite(value) THEN value ELSE fill_value END AS value
FROM (FROM holdout_flows UNPIVOT INCLUDE NULLS (value FOR feature IN ($features)))
JOIN fill_values USING (feature)
