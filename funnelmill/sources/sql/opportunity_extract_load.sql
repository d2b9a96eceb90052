-- uses: accepted_extract_rows
SELECT * EXCLUDE (_synced_at) REPLACE (opp_amount::DOUBLE AS opp_amount), _synced_at AS synced_at
FROM accepted_extract_rows
