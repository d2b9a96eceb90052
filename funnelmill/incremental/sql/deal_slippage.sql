-- uses: opportunity_snapshots, newest_deal_versions
WITH revisions AS (
    SELECT
        later.opp_id, later.valid_from, coalesce(later.close_date - earlier.close_date, 0) AS days,
        coalesce(later.opp_amount::DECIMAL(18, 2) - earlier.opp_amount::DECIMAL(18, 2), 0) AS change
    FROM opportunity_snapshots earlier
    JOIN opportunity_snapshots later
        ON later.opp_id = earlier.opp_id AND later.valid_from = earlier.valid_to
    JOIN newest_deal_versions newest ON newest.opp_id = later.opp_id
    WHERE later.opp_stage_num < 5 AND coalesce(newest.opp_stage_num, 0) < 5
        AND newest.is_closed IS NOT TRUE AND newest.is_test IS NOT TRUE
)
SELECT
    opp_id, count(*) FILTER (days > 0) AS times_pushed, count(*) FILTER (days < 0) AS times_pulled,
    sum(days)::BIGINT AS days_slipped, sum(change)::DOUBLE AS amount_change,
    max(valid_from) AS last_revised_at
FROM revisions
WHERE days != 0 OR change != 0
GROUP BY opp_id
