-- uses: judged_scores
WITH binned AS (SELECT *, greatest(0, least(9, floor(confidence * 10))) AS own FROM judged_scores),
bins AS (
    SELECT
        model_name, split, bin_no::INTEGER AS bin_no,
        count(*) FILTER (own = bin_no) AS n_rows,
        avg(confidence) FILTER (own = bin_no) AS mean_confidence,
        avg((prediction = label)::INTEGER) FILTER (own = bin_no) AS accuracy,
        count(*) FILTER (own >= bin_no AND prediction <> 'BenignTraffic') AS alerts_kept,
        count(*) FILTER (own >= bin_no AND prediction <> 'BenignTraffic' AND label = 'BenignTraffic') AS false_alerts,
        count(*) FILTER (label <> 'BenignTraffic' AND (own < bin_no OR prediction = 'BenignTraffic')) AS missed_attacks
    FROM binned, range(10) AS numbers(bin_no)
    GROUP BY ALL
)
SELECT
    model_name, split, bin_no, n_rows, mean_confidence, accuracy,
    sum(n_rows * abs(accuracy - mean_confidence)) OVER run / sum(n_rows) OVER run AS calibration_error,
    alerts_kept, false_alerts, missed_attacks
FROM bins
WINDOW run AS (PARTITION BY model_name, split)
