-- uses: sample_cells
WITH ranges AS (
    SELECT
        feature,
        min(finite) - if(min(finite) = max(finite), 0.5, 0) AS range_min,
        max(finite) + if(min(finite) = max(finite), 0.5, 0) AS range_max
    FROM sample_cells
    WHERE finite IS NOT NULL
    GROUP BY feature
),
counts AS (
    SELECT feature, least(floor((finite - range_min) / (range_max - range_min) * 60), 59) AS bin_no, count(*) AS n
    FROM sample_cells JOIN ranges USING (feature)
    WHERE finite IS NOT NULL
    GROUP BY ALL
)
SELECT feature, bin_no::INT AS bin_no, range_min, range_max, coalesce(n, 0) AS n_rows
FROM (SELECT *, unnest(range(60)) AS bin_no FROM ranges) LEFT JOIN counts USING (feature, bin_no)
