-- uses: sample_cells
WITH sizes AS (SELECT label, count(*) AS n FROM sample_flows WHERE label IS NOT NULL GROUP BY label),
written AS (SELECT DISTINCT coalesce(label, 'None') AS label FROM sample_flows),
contents AS (SELECT DISTINCT if(isnan(COLUMNS($names)), NULL, COLUMNS($names)), label FROM sample_flows)
SELECT
    count(*) AS n_rows,
    len($names)::INT AS feature_count,
    (SELECT count(*) FROM sample_cells WHERE value IS NULL) AS missing_cells,
    (SELECT count(*) FROM sample_cells WHERE isinf(value)) AS infinite_cells,
    count(*) - (SELECT count(*) FROM contents) AS duplicate_rows,
    count(DISTINCT label) AS label_count,
    (SELECT max(n) FROM sizes) AS largest_class_rows,
    (SELECT min(n) FROM sizes) AS smallest_class_rows,
    (SELECT count(*) FROM written ANTI JOIN label_taxonomy USING (label)) AS labels_outside_taxonomy,
    (SELECT count(*) FROM label_taxonomy ANTI JOIN written USING (label)) AS labels_missing_from_data
FROM sample_flows
