-- uses: top_classes
SELECT
    model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY count(*) DESC, min(score_id))::INT AS attack_rank,
    prediction,
    count(*) AS n_rows,
    min(score_id) AS first_score_id
FROM top_classes
WHERE prediction <> 'BenignTraffic'
GROUP BY model_name, prediction
QUALIFY attack_rank <= 3
