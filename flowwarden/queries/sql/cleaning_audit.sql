-- uses: tidy_flows known_flows
SELECT
    count(*) AS raw_rows,
    count(*) FILTER (label IS NULL) AS null_label_rows,
    count(*) FILTER (label = '') AS blank_label_rows,
    count(*) FILTER (label <> '' AND family IS NULL) AS unknown_label_rows,
    count(family) - (SELECT count(*) FROM known_flows) AS duplicate_rows,
    count(*) - (SELECT count(*) FROM known_flows) AS removed_rows,
    (SELECT count(*) FROM known_flows) AS clean_rows,
    (SELECT count(DISTINCT label) FROM known_flows) AS n_classes
FROM tidy_flows LEFT JOIN label_taxonomy USING (label)
