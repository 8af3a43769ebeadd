-- uses: judged_scores
WITH scored AS (
    SELECT
        model_name, split, known.label, judged_scores.label = known.label AS is_positive,
        coalesce([e.p FOR e IN usable IF e.label = known.label][1], 0) + 0.0 AS score
    FROM judged_scores, label_taxonomy AS known
),
ranked AS (
    SELECT
        *,
        (rank() OVER upwards + count(*) OVER upwards) / 2 AS mid_rank,
        avg(is_positive::INTEGER) OVER (PARTITION BY model_name, split, label ORDER BY score DESC) AS precision
    FROM scored
    WINDOW upwards AS (PARTITION BY model_name, split, label ORDER BY score)
)
SELECT
    model_name, split, label,
    count(*) FILTER (is_positive) AS positives,
    count(*) FILTER (NOT is_positive) AS negatives,
    (avg(mid_rank) FILTER (is_positive) - (positives + 1) / 2) / nullif(negatives, 0) AS roc_auc,
    avg(precision) FILTER (is_positive) AS average_precision
FROM ranked
GROUP BY model_name, split, label
