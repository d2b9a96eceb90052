-- uses: newest_deal_versions
SELECT
    * EXCLUDE (_synced_at, line_id) REPLACE (opp_amount::DOUBLE AS opp_amount),
    _synced_at AS synced_at, line_id
FROM newest_deal_versions
