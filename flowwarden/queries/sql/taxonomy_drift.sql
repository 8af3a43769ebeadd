WITH seen AS (
    SELECT source, coalesce(label, 'None') AS label, count(*) AS n_rows
    FROM (
        SELECT 'sample_flows' AS source, label FROM sample_flows
        UNION ALL SELECT 'holdout_flows', label FROM holdout_flows
        UNION ALL SELECT 'live_flows', label FROM live_flows
    )
    GROUP BY ALL
),
expected AS (
    SELECT unnest(['sample_flows', 'holdout_flows', 'live_flows']) AS source, label FROM label_taxonomy
)
SELECT source, label, 'outside_taxonomy' AS drift, n_rows FROM seen ANTI JOIN expected USING (source, label)
UNION ALL
SELECT source, label, 'missing_from_data', 0 FROM expected ANTI JOIN seen USING (source, label)
