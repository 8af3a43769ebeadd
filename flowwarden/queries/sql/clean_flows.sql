-- uses: cleaned_flows
SELECT * FROM cleaned_flows
