-- uses: tidy_flows
SELECT
    label, family,
    CASE WHEN family IS NULL THEN 'missing' WHEN n IS NULL THEN 'extra' ELSE 'mapped' END AS status,
    coalesce(n, 0) AS n_rows
FROM (SELECT label, count(*) AS n FROM tidy_flows WHERE label <> '' GROUP BY label)
FULL JOIN label_taxonomy USING (label)
WHERE label <> 'BenignTraffic'
