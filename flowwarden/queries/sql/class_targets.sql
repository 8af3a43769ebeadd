SELECT
    label, raw_rows,
    floor(median(raw_rows) OVER ())::BIGINT AS cap,
    least(raw_rows, cap) AS target_rows,
    target_rows / raw_rows AS keep_fraction
FROM (SELECT label, count(*) AS raw_rows FROM sample_flows WHERE label IS NOT NULL GROUP BY label)
