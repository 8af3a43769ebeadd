-- uses: sample_cells
SELECT
    *,
    CASE WHEN selected THEN row_number() OVER (
        PARTITION BY selected ORDER BY abs(skewness) DESC, list_position($names, feature)
    )::INT END AS skew_rank
FROM (
    SELECT
        feature,
        CASE WHEN count(finite) >= 3 THEN if(min(finite) = max(finite), 0, skewness(finite)) END AS skewness,
        count(DISTINCT finite) AS distinct_values,
        count(*) FILTER (value IS DISTINCT FROM 0) / count(*) AS nonzero_share,
        coalesce(abs(skewness) > 1 AND distinct_values >= 50 AND nonzero_share >= 0.05, false) AS selected
    FROM sample_cells
    GROUP BY feature
)
