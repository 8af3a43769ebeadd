-- uses: cleaned_flows
SELECT * FROM cleaned_flows WHERE label IN (SELECT label FROM label_taxonomy)
