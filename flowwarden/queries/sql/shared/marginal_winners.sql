-- uses: marginals class_order
SELECT score_id, coalesce(best.label, 'BenignTraffic') AS prediction, coalesce(probability, 0) AS confidence
FROM stage_log
LEFT JOIN (
    SELECT * FROM marginals LEFT JOIN class_order USING (label)
    QUALIFY row_number() OVER (
        PARTITION BY score_id ORDER BY probability DESC, class_position NULLS LAST, label
    ) = 1
) AS best USING (score_id)
WHERE isfinite(p_attack)
