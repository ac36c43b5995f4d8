WITH {exports},
bad AS (SELECT upload_id, row_no, source, file_name, reason FROM exports WHERE reason IS NOT NULL)
SELECT upload_id, row_no, source, file_name, reason, count(*) OVER (PARTITION BY upload_id, reason) AS rows_in_reason FROM bad
