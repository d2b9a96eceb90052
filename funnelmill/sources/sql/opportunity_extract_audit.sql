-- uses: classified_extract_lines
SELECT
    file_name, min(landed_at) AS landed_at, count(*) AS line_count,
    count(*) FILTER (outcome = 'header') AS header_lines,
    count(*) FILTER (outcome = 'accepted') AS accepted,
    count(*) FILTER (outcome = 'shape') AS rejected_shape,
    count(*) FILTER (outcome = 'type') AS rejected_type,
    count(*) FILTER (outcome = 'required') AS rejected_required,
    count(DISTINCT opp_id) FILTER (outcome = 'accepted') AS distinct_opps
FROM classified_extract_lines
GROUP BY file_name
