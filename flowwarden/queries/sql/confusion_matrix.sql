-- uses: judged_scores
WITH counts AS (
    SELECT model_name, split, label AS true_label, prediction AS predicted_label, count(*) AS n
    FROM judged_scores
    GROUP BY ALL
),
grid AS (
    SELECT model_name, split, truth.label AS true_label, answer.label AS predicted_label
    FROM (SELECT DISTINCT model_name, split FROM counts), label_taxonomy AS truth, label_taxonomy AS answer
)
SELECT
    model_name, split, true_label, predicted_label,
    coalesce(n, 0) AS n_rows,
    coalesce(n / sum(n) OVER (PARTITION BY model_name, split, true_label), 0) AS share_of_true,
    coalesce(n / sum(n) OVER (PARTITION BY model_name, split, predicted_label), 0) AS share_of_predicted,
    coalesce(n / sum(n) OVER (PARTITION BY model_name, split), 0) AS share_of_all
FROM grid LEFT JOIN counts USING (model_name, split, true_label, predicted_label)
