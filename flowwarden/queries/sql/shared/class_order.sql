SELECT
    label, family,
    (row_number() OVER (ORDER BY label <> 'BenignTraffic', family_order, label) - 1)::INT AS class_position,
    (row_number() OVER (ORDER BY label) - 1)::INT AS label_encoded
FROM label_taxonomy
