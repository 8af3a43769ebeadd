SELECT
    score_id, split, label, p_attack, best.family AS best_family,
    list_filter(best.classes, lambda e: e.label IS NOT NULL AND isfinite(e.p)) AS usable_classes,
    list_max([e.p FOR e IN usable_classes]) AS class_p,
    [e.label FOR e IN usable_classes IF e.p = class_p][1] AS best_class,
    CASE WHEN isfinite(p_attack) THEN p_attack >= 0.3::DOUBLE END AS is_attack,
    CASE WHEN is_attack THEN best_family END AS family,
    CASE WHEN is_attack THEN best_class WHEN NOT is_attack THEN 'BenignTraffic' END AS prediction
FROM (
    SELECT
        *,
        list_filter(families, lambda e: e.family IS NOT NULL AND isfinite(e.p)) AS usable,
        list_max([e.p FOR e IN usable]) AS family_p,
        [e FOR e IN usable IF e.p = family_p][1] AS best
    FROM stage_log
)
