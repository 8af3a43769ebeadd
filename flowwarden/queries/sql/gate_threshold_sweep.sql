-- uses: routed_scores
WITH decided AS (
    SELECT label, step_no, step_no / 20 AS threshold, if(p_attack >= threshold, best_class, 'BenignTraffic') AS answer
    FROM (SELECT *, unnest(range(1, 20))::INT AS step_no FROM routed_scores)
    WHERE split = 'val' AND label IS NOT NULL AND isfinite(p_attack) AND best_class IS NOT NULL
),
classes AS (
    SELECT step_no, class, count(*) FILTER (label = answer) / count(*) AS f1
    FROM (SELECT *, unnest([label, answer]) AS class FROM decided)
    GROUP BY ALL
)
SELECT
    step_no, threshold,
    count(*) AS n_rows,
    count(*) FILTER (answer = 'BenignTraffic' AND label <> answer) AS missed_attacks,
    count(*) FILTER (label = 'BenignTraffic' AND label <> answer) AS false_alerts,
    macro_f1
FROM decided JOIN (SELECT step_no, avg(f1) AS macro_f1 FROM classes GROUP BY ALL) USING (step_no)
GROUP BY ALL
