WITH
split AS (
    SELECT
        *,
        regexp_full_match(csv_line || ',', '(("([^"]|"")*"|[^",]*),){19}') AS has_shape,
        [
            nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] AS f
    FROM raw_sf_opportunity_extracts
),
typed AS (
    SELECT
        *,
        f[1] AS opp_id, f[2] AS account_id, f[3] AS owner_id, f[4] AS opp_name, f[5] AS opp_stage,
        try_cast(regexp_extract(f[6], '^-?[0-9]{1,9}$') AS INT) AS opp_stage_num,
        try_cast(regexp_extract(f[7], '^-?[0-9]{1,16}(\.[0-9]{1,2})?$') AS DECIMAL(18, 2)) AS opp_amount,
        f[8] AS currency, f[9] AS opp_type, f[10] AS lead_source,
        try_cast(f[11] AS BOOLEAN) AS is_partner_sourced,
        try_cast(regexp_extract(f[12], '^[0-9-]{10}$') AS DATE) AS created_date,
        try_cast(regexp_extract(f[13], '^[0-9-]{10}$') AS DATE) AS close_date,
        try_cast(f[14] AS BOOLEAN) AS is_won,
        try_cast(f[15] AS BOOLEAN) AS is_closed,
        try_cast(f[16] AS BOOLEAN) AS is_test,
        f[17] AS source_hs_contact_id, f[18] AS source_sf_lead_id,
        try_cast(regexp_extract(f[19], '^[0-9: -]{19}$') AS TIMESTAMP) AS _synced_at
    FROM split
)
SELECT
    * EXCLUDE (f, has_shape),
    CASE
        WHEN csv_line = 'opp_id,account_id,owner_id,opp_name,opp_stage,opp_stage_num,opp_amount,'
            || 'currency,opp_type,lead_source,is_partner_sourced,created_date,close_date,is_won,'
            || 'is_closed,is_test,source_hs_contact_id,source_sf_lead_id,_synced_at' THEN 'header'
        WHEN NOT has_shape THEN 'shape'
        WHEN (f[6] IS NULL) != (opp_stage_num IS NULL)
            OR (f[7] IS NULL) != (opp_amount IS NULL)
            OR f[11] IS DISTINCT FROM is_partner_sourced::VARCHAR
            OR f[12] IS DISTINCT FROM created_date::VARCHAR
            OR f[13] IS DISTINCT FROM close_date::VARCHAR
            OR f[14] IS DISTINCT FROM is_won::VARCHAR
            OR f[15] IS DISTINCT FROM is_closed::VARCHAR
            OR f[16] IS DISTINCT FROM is_test::VARCHAR
            OR f[19] IS DISTINCT FROM _synced_at::VARCHAR THEN 'type'
        WHEN opp_id IS NULL OR _synced_at IS NULL THEN 'required'
        ELSE 'accepted'
    END AS outcome
FROM typed
