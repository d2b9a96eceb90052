-- uses: stg_opportunities, opportunities_enriched
WITH stays AS (
    SELECT
        opp_id, segment, opp_type, to_stage_num AS stage_num,
        ['Discovery', 'Demo', 'Proposal', 'Negotiation'][to_stage_num] AS stage_name,
        changed_at AS stage_entered_at,
        coalesce(
            lead(changed_at) OVER (PARTITION BY opp_id ORDER BY changed_at, history_id),
            close_date::TIMESTAMP,
            TIMESTAMP '2026-04-01'
        ) AS stage_exited_at
    FROM raw_sf_opportunity_stage_history
    JOIN stg_opportunities USING (opp_id)
    JOIN opportunities_enriched USING (opp_id)
)
SELECT *, greatest(stage_exited_at::DATE - stage_entered_at::DATE, 0)::BIGINT AS days_in_stage
FROM stays
WHERE stage_num IN (1, 2, 3, 4)
