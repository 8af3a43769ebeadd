-- uses: routed_scores
WITH verdicts AS (
    SELECT
        'gate' AS stage, split,
        if(label = 'BenignTraffic', label, 'Attack') AS truth,
        if(p_attack >= 0.5, 'Attack', 'BenignTraffic') AS answer
    FROM stage_log
    WHERE label IS NOT NULL AND isfinite(p_attack)
    UNION ALL
    SELECT 'family', split, label_taxonomy.family, best_family
    FROM routed_scores JOIN label_taxonomy USING (label)
    WHERE label <> 'BenignTraffic' AND best_family IS NOT NULL
),
classes AS (
    SELECT
        stage, split, entry,
        count(*) FILTER (truth = entry) AS support,
        count(*) FILTER (answer = entry) AS predicted,
        count(*) FILTER (truth = answer) AS hits,
        coalesce(hits / nullif(predicted, 0), 0) AS precision,
        coalesce(hits / nullif(support, 0), 0) AS recall,
        2 * hits / (support + predicted) AS f1
    FROM (SELECT *, unnest(list_distinct([truth, answer])) AS entry FROM verdicts)
    GROUP BY stage, split, entry
),
entries AS (
    SELECT stage, split, entry, support, precision, recall, f1 FROM classes
    UNION ALL
    SELECT stage, split, 'macro avg', sum(support)::BIGINT, avg(precision), avg(recall), avg(f1)
    FROM classes GROUP BY ALL
    UNION ALL
    SELECT
        stage, split, 'weighted avg', sum(support)::BIGINT,
        wavg(precision, support), wavg(recall, support), wavg(f1, support)
    FROM classes GROUP BY ALL
)
SELECT * FROM entries
JOIN (SELECT stage, split, avg((truth = answer)::INT) AS accuracy FROM verdicts GROUP BY ALL) USING (stage, split)
