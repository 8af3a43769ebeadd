-- uses: known_flows
SELECT
    label, n_rows,
    sum(n_rows) OVER () / (count(*) OVER () * n_rows) AS class_weight,
    row_number() OVER (ORDER BY n_rows, label)::INT AS weight_rank
FROM (SELECT label, count(*) AS n_rows FROM known_flows GROUP BY label)
