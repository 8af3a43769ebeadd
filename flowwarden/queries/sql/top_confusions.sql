-- uses: judged_scores
SELECT
    model_name, split,
    row_number() OVER (
        PARTITION BY model_name, split ORDER BY share_of_true DESC, true_label, predicted_label
    )::INT AS mistake_rank,
    true_label, predicted_label, n_rows, share_of_true
FROM (
    SELECT
        model_name, split, label AS true_label, prediction AS predicted_label,
        count(*) AS n_rows,
        count(*) / sum(count(*)) OVER (PARTITION BY model_name, split, label) AS share_of_true
    FROM judged_scores
    WHERE label IN (SELECT label FROM label_taxonomy) AND prediction IN (SELECT label FROM label_taxonomy)
    GROUP BY model_name, split, label, prediction
)
WHERE true_label <> predicted_label
QUALIFY mistake_rank <= 10
