WITH {exports},
files AS (
    SELECT portfolio_id, source, upload_id, arg_min(file_name, row_no) AS file_name, count(*) AS row_count, count(reason) AS rejected_rows,
           min("timestamp") FILTER (WHERE reason IS NULL) AS first_time, max("timestamp") FILTER (WHERE reason IS NULL) AS last_time,
           list(DISTINCT id) FILTER (WHERE trim(id) <> '') AS refs
    FROM exports GROUP BY ALL
)
SELECT f.portfolio_id, f.source, f.upload_id, f.file_name, f.row_count, f.rejected_rows, f.first_time, f.last_time,
       (SELECT count(*) FROM exports e WHERE e.portfolio_id = f.portfolio_id AND e.source = f.source AND e.upload_id = f.upload_id AND trim(e.id) <> ''
          AND EXISTS (SELECT 1 FROM exports o WHERE o.portfolio_id = e.portfolio_id AND o.source = e.source AND o.upload_id < e.upload_id AND o.id = e.id)) AS repeated_rows,
       (SELECT min(o.upload_id) FROM files o WHERE o.portfolio_id = f.portfolio_id AND o.source = f.source AND o.upload_id < f.upload_id
          AND len(f.refs) > 0 AND list_has_all(o.refs, f.refs)) AS copy_of,
       CAST(CAST(f.first_time AS DATE) - (SELECT CAST(max(e."timestamp") AS DATE) FROM exports e
          WHERE e.portfolio_id = f.portfolio_id AND e.source = f.source AND e.reason IS NULL AND e."timestamp" < f.first_time) AS INTEGER) AS gap_days
FROM files f
