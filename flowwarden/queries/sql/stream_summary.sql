-- uses: top_classes
SELECT
    model_name,
    count(*) AS n_rows,
    count(*) FILTER (prediction <> 'BenignTraffic') AS n_alerts,
    n_alerts / n_rows AS alert_rate,
    count(label) AS n_labelled,
    count(*) FILTER (prediction = label) AS n_correct,
    n_correct / nullif(n_labelled, 0) AS accuracy
FROM top_classes
WHERE prediction IS NOT NULL
GROUP BY model_name
