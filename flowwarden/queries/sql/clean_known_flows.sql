-- uses: known_flows
SELECT * FROM known_flows
