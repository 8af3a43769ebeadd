-- uses: tidy_flows
SELECT * FROM tidy_flows
WHERE label <> ''
QUALIFY row_number() OVER (PARTITION BY $features, label ORDER BY flow_id) = 1
