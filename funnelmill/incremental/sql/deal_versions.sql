-- uses: accepted_extract_rows
SELECT * FROM raw_sf_opportunities
UNION ALL BY NAME
SELECT * FROM accepted_extract_rows
