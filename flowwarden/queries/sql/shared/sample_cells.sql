SELECT feature, if(isnan(value), NULL, value) AS value, CASE WHEN isfinite(value) THEN value END AS finite
FROM sample_flows UNPIVOT INCLUDE NULLS (value FOR feature IN ($features))
