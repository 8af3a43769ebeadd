-- uses: judged_scores
WITH classes AS (
    SELECT
        model_name, split, class,
        count(*) FILTER (label = class) AS support,
        count(*) FILTER (label = prediction) AS hits,
        2 * hits / (support + count(*) FILTER (prediction = class)) AS f1
    FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class FROM judged_scores)
    GROUP BY model_name, split, class
)
SELECT
    model_name, split,
    sum(support)::BIGINT AS n_rows,
    sum(hits) / n_rows AS accuracy,
    avg(f1) AS macro_f1,
    sum(f1 * support) / n_rows AS weighted_f1
FROM classes
GROUP BY model_name, split
