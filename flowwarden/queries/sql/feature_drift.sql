-- uses: known_flows
WITH cells AS (
    SELECT feature, is_live, CASE WHEN isfinite(value) THEN value + 0.0 END AS finite
    FROM (SELECT false AS is_live, $features FROM known_flows UNION ALL SELECT true, $features FROM live_flows)
    UNPIVOT INCLUDE NULLS (value FOR feature IN ($features))
),
compared AS (
    SELECT
        *,
        abs(
            count(finite) FILTER (is_live) OVER so_far / nullif(count(finite) FILTER (is_live) OVER whole, 0)
            - count(finite) FILTER (NOT is_live) OVER so_far / nullif(count(finite) FILTER (NOT is_live) OVER whole, 0)
        ) AS gap,
        finite NOT BETWEEN min(finite) FILTER (NOT is_live) OVER whole
            AND max(finite) FILTER (NOT is_live) OVER whole AS is_outside
    FROM cells
    WINDOW whole AS (PARTITION BY feature), so_far AS (PARTITION BY feature ORDER BY finite)
)
SELECT
    feature,
    count(finite) FILTER (NOT is_live) AS train_values,
    count(finite) FILTER (is_live) AS live_values,
    avg((finite IS NULL)::INTEGER) FILTER (NOT is_live) AS train_missing_share,
    avg((finite IS NULL)::INTEGER) FILTER (is_live) AS live_missing_share,
    max(gap) AS ks_distance,
    CASE WHEN max(gap) IS NOT NULL THEN count(*) FILTER (is_outside) END AS out_of_range,
    round(max(gap), 12) > 0.1 AS drifted
FROM compared
GROUP BY feature
