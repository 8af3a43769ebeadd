SELECT
    flow_id,
    if(isnan(COLUMNS($names)), NULL, COLUMNS($names)) AS "\0",
    regexp_replace(label, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS label
FROM sample_flows
