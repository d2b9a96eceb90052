-- uses: fct_leads
WITH
peaks AS (
    SELECT hs_contact_id, max(new_score) AS peak FROM raw_hs_lead_score_history GROUP BY hs_contact_id
),
leads AS (
    SELECT unnest([segment, 'All']) AS segment, peak, reached_opp, is_won
    FROM fct_leads LEFT JOIN peaks USING (hs_contact_id)
    UNION ALL
    SELECT 'All', NULL, NULL, NULL
)
SELECT
    threshold, segment, count(*) FILTER (peak >= threshold) AS mqls,
    count(*) FILTER (peak >= threshold AND reached_opp) AS with_opportunity,
    count(*) FILTER (peak >= threshold AND is_won) AS won,
    mqls / nullif(count(*) FILTER (peak >= 50), 0) - 1 AS uplift
FROM (SELECT *, unnest(range(30, 75, 5))::INT AS threshold FROM leads)
GROUP BY threshold, segment
