-- uses: tidy_flows
SELECT flow_id, label, (dense_rank() OVER (ORDER BY label) - 1)::INT AS label_encoded
FROM tidy_flows
WHERE label <> ''
