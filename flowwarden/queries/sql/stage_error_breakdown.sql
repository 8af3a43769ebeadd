-- uses: routed_scores
SELECT
    split, label,
    count(*) AS n_rows,
    count(*) FILTER (outcome = 'correct') AS correct,
    count(*) FILTER (outcome = 'gate') AS gate_errors,
    count(*) FILTER (outcome = 'family') AS family_errors,
    count(*) FILTER (outcome = 'class') AS class_errors
FROM (
    SELECT
        split, label,
        CASE
            WHEN prediction = label THEN 'correct'
            WHEN label = 'BenignTraffic' OR NOT is_attack THEN 'gate'
            WHEN routed_scores.family IS DISTINCT FROM label_taxonomy.family THEN 'family'
            ELSE 'class'
        END AS outcome
    FROM routed_scores JOIN label_taxonomy USING (label)
    WHERE isfinite(p_attack)
)
GROUP BY split, label
