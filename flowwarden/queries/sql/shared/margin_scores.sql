-- uses: judged_scores
WITH decided AS (
    SELECT
        model_name, label, step_no,
        step_no * 0.05::DOUBLE AS margin,
        if(gap <= margin, 'BenignTraffic', prediction) AS answer
    FROM (SELECT *, unnest(range(13))::INT AS step_no FROM judged_scores WHERE split = 'val')
),
classes AS (
    SELECT model_name, step_no, margin, class, count(*) FILTER (label = answer) / count(*) AS f1
    FROM (SELECT *, unnest([label, answer]) AS class FROM decided)
    GROUP BY ALL
)
SELECT
    model_name, step_no, margin,
    avg(f1) AS macro_f1,
    coalesce(max(f1) FILTER (class = 'BenignTraffic'), 0) AS benign_f1
FROM classes
GROUP BY ALL
