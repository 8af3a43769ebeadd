-- uses: tidy_flows
SELECT
    flow_id, label,
    CASE WHEN label = 'BenignTraffic' THEN label ELSE 'Attack' END AS gate_label,
    CASE WHEN label <> 'BenignTraffic' THEN family END AS family
FROM tidy_flows LEFT JOIN label_taxonomy USING (label)
WHERE label <> ''
