-- uses: judged_scores
SELECT
    model_name, split, known.label,
    count(*) FILTER (scores.label = known.label) AS support,
    count(*) FILTER (prediction = known.label) AS predicted,
    count(*) FILTER (scores.label = known.label AND prediction = known.label) AS hits,
    coalesce(hits / nullif(predicted, 0), 0) AS precision,
    coalesce(hits / nullif(support, 0), 0) AS recall,
    coalesce(2 * hits / nullif(support + predicted, 0), 0) AS f1
FROM judged_scores AS scores, label_taxonomy AS known
GROUP BY model_name, split, known.label
