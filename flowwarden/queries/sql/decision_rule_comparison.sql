-- uses: routed_scores marginal_winners
WITH decided AS (
    SELECT
        split, label,
        unnest(['routed', 'marginal']) AS decision_rule,
        unnest([routed.prediction, marginal.prediction]) AS answer,
        routed.prediction <> marginal.prediction AS differs
    FROM routed_scores AS routed JOIN marginal_winners AS marginal USING (score_id)
    WHERE label IS NOT NULL AND routed.prediction IS NOT NULL
),
classes AS (
    SELECT split, decision_rule, class, count(*) FILTER (label = answer) / count(*) AS f1
    FROM (SELECT *, unnest([label, answer]) AS class FROM decided)
    GROUP BY ALL
)
SELECT
    split, decision_rule,
    count(*) AS n_rows,
    avg((label = answer)::INT) AS accuracy,
    macro_f1,
    count(*) FILTER (answer = 'BenignTraffic' AND label <> answer) AS missed_attacks,
    count(*) FILTER (label = 'BenignTraffic' AND label <> answer) AS false_alerts,
    count(*) FILTER (differs) AS disagreements
FROM decided
JOIN (SELECT split, decision_rule, avg(f1) AS macro_f1 FROM classes GROUP BY ALL) USING (split, decision_rule)
GROUP BY ALL
