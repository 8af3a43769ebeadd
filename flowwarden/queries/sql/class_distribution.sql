SELECT
    label,
    count(*) AS n_rows,
    count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY count(*) DESC, label)::INT AS size_rank
FROM sample_flows
WHERE label IS NOT NULL
GROUP BY label
