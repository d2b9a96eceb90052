-- uses: deal_versions
WITH
settled AS (
    SELECT
        opp_id, _synced_at AS valid_from, opp_stage_num, opp_amount::DOUBLE AS opp_amount,
        nullif(owner_id, '') AS owner_id, close_date
    FROM deal_versions
    QUALIFY row_number() OVER (PARTITION BY opp_id, _synced_at ORDER BY line_id DESC NULLS LAST) = 1
),
changed AS (
    SELECT *
    FROM settled
    WINDOW versions AS (PARTITION BY opp_id ORDER BY valid_from)
    QUALIFY row_number() OVER versions = 1
        OR opp_stage_num IS DISTINCT FROM lag(opp_stage_num) OVER versions
        OR opp_amount IS DISTINCT FROM lag(opp_amount) OVER versions
        OR owner_id IS DISTINCT FROM lag(owner_id) OVER versions
        OR close_date IS DISTINCT FROM lag(close_date) OVER versions
)
SELECT
    opp_id, valid_from, lead(valid_from) OVER (PARTITION BY opp_id ORDER BY valid_from) AS valid_to,
    valid_to IS NULL AS is_current, opp_stage_num, opp_amount, owner_id, close_date
FROM changed
