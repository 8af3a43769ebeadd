-- uses: top_classes
SELECT
    model_name,
    make_timestamp((floor(epoch_us(sent_at) / 3600000000) * 3600000000)::BIGINT) AS hour_start,
    count(*) AS n_rows,
    count(*) FILTER (prediction <> 'BenignTraffic') AS n_alerts,
    n_alerts / n_rows AS alert_rate
FROM top_classes
WHERE prediction IS NOT NULL AND sent_at IS NOT NULL
GROUP BY model_name, hour_start
