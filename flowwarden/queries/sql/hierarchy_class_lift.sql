-- uses: known_class_scores
SELECT
    split, label, family,
    flat.support AS flat_support, staged.support AS staged_support,
    flat.f1 AS flat_f1, staged.f1 AS staged_f1, staged.f1 - flat.f1 AS lift
FROM known_class_scores AS flat
JOIN known_class_scores AS staged USING (split, label)
JOIN label_taxonomy USING (label)
WHERE flat.model_name = 'forest_r08' AND staged.model_name = 'staged_r09'
