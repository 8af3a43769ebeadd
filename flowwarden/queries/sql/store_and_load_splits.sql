-- uses: class_order
SELECT flow_id, split, if(isnan(COLUMNS($names)), NULL, COLUMNS($names)) AS "\0", class_order.label, label_encoded
FROM holdout_flows AS flows
JOIN class_order
    ON class_order.label = regexp_replace(flows.label, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')
