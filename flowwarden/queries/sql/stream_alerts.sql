-- uses: top_classes
SELECT
    score_id, sent_at, model_name, prediction, confidence,
    prediction <> 'BenignTraffic' AS is_alert,
    prediction <> label AS misclassified
FROM top_classes
WHERE prediction IS NOT NULL
