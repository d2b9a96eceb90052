-- uses: classified_extract_lines
SELECT * EXCLUDE (file_name, landed_at, csv_line, outcome)
FROM classified_extract_lines
WHERE outcome = 'accepted'
