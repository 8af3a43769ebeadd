SELECT
    score_id, sent_at, model_name, split, label,
    list_filter(probs, lambda e: e.label IS NOT NULL AND isfinite(e.p)) AS usable,
    list_max([e.p FOR e IN usable]) AS confidence,
    [e.label FOR e IN usable IF e.p = confidence][1] AS prediction,
    confidence - coalesce([e.p FOR e IN usable IF e.label = 'BenignTraffic'][1], 0) AS gap
FROM score_log
