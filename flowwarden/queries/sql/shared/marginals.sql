SELECT score_id, label, sum(p) AS probability
FROM (
    SELECT score_id, 'BenignTraffic' AS label, 1 - p_attack AS p FROM stage_log WHERE isfinite(p_attack)
    UNION ALL
    SELECT score_id, item.label, (p_attack * branch.p) * item.p
    FROM (SELECT *, unnest(branch.classes) AS item FROM (SELECT *, unnest(families) AS branch FROM stage_log))
    WHERE isfinite(p_attack)
        AND branch.family IS NOT NULL AND isfinite(branch.p)
        AND item.label IS NOT NULL AND isfinite(item.p)
)
GROUP BY score_id, label
HAVING probability > 0
