-- uses: known_class_scores
SELECT *, row_number() OVER (PARTITION BY model_name, split ORDER BY f1, label)::INT AS worst_rank
FROM known_class_scores
