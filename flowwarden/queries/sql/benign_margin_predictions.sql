-- uses: top_classes
SELECT score_id, model_name, prediction AS top_class, gap, if(gap <= 0.25, 'BenignTraffic', prediction) AS prediction
FROM top_classes
WHERE prediction IS NOT NULL
