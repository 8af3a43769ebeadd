-- uses: known_class_scores
SELECT
    *,
    coalesce(hits / nullif(predicted, 0), 0) AS precision,
    coalesce(hits / nullif(support, 0), 0) AS recall,
    coalesce(2 * hits / nullif(support + predicted, 0), 0) AS f1
FROM (
    SELECT model_name, label, sum(COLUMNS(['support', 'predicted', 'hits']))::BIGINT AS "\0"
    FROM known_class_scores
    GROUP BY model_name, label
)
