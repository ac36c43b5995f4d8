SELECT 'price_pages' AS source_table, request_id, status_code, 'status' AS reason FROM price_pages WHERE status_code <> 200
UNION ALL
SELECT 'price_pages', request_id, status_code, 'error' FROM price_pages
WHERE endpoint = 'OHLC' AND status_code = 200 AND json_valid(body)
  AND coalesce(json_array_length(json_extract(json(body), '$.error')), 0) > 0
UNION ALL
SELECT 'transfer_pages', request_id, status_code, 'status' FROM transfer_pages WHERE status_code <> 200
