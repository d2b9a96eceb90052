-- uses: deal_versions
SELECT *
FROM deal_versions
QUALIFY row_number() OVER (PARTITION BY opp_id ORDER BY _synced_at DESC, line_id DESC NULLS LAST) = 1
