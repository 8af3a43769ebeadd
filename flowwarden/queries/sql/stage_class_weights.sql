-- uses: known_flows
WITH attacks AS (
    SELECT label, family FROM known_flows JOIN label_taxonomy USING (label) WHERE label <> 'BenignTraffic'
),
targets AS (
    SELECT 'gate' AS stage_model, if(label = 'BenignTraffic', label, 'Attack') AS target FROM known_flows
    UNION ALL SELECT 'family', family FROM attacks
    UNION ALL SELECT family, label FROM attacks
)
SELECT *, sum(n_rows) OVER stage / (count(*) OVER stage * n_rows) AS class_weight
FROM (SELECT stage_model, target, count(*) AS n_rows FROM targets GROUP BY ALL)
WINDOW stage AS (PARTITION BY stage_model)
