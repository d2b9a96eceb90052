SELECT
    account_id, account_name,
    coalesce(
        segment_canonical,
        if(employee_count < 200, 'SMB', if(employee_count < 2000, 'Mid-Market', 'Enterprise'))
    ) AS segment,
    industry, country, employee_count, created_date, is_test IS TRUE AS is_test
FROM raw_sf_accounts a
LEFT JOIN raw_ref_segment_map m ON m.segment_raw = nullif(trim(a.segment_raw, ' '), '')
