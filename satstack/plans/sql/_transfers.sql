-- Elements of status-200 transfer pages whose body is a JSON array.
tr_pages AS (
    SELECT request_id, portfolio_id, fetched_at, body FROM transfer_pages
    WHERE status_code = 200 AND json_valid(body) AND json_type(json(body)) = 'ARRAY'
),
tr_items AS (
    SELECT request_id, portfolio_id, fetched_at, pos, json_extract(json(body), '$[' || pos || ']') AS j
    FROM (SELECT *, unnest(range(CAST(json_array_length(json(body)) AS BIGINT))) AS pos FROM tr_pages)
),
transfers AS (
    SELECT request_id, portfolio_id, fetched_at, CAST(pos AS INTEGER) AS pos,
           json_extract_string(j, '$.type') AS type, json_extract_string(j, '$.status') AS status,
           coalesce(CAST(TRY_CAST(json_extract_string(j, '$.timestampms') AS DOUBLE) AS BIGINT), 0) AS timestampms,
           coalesce(json_extract_string(j, '$.eid'), '') AS eid,
           json_extract_string(j, '$.currency') AS currency, json_extract_string(j, '$.amount') AS amount,
           json_extract_string(j, '$.method') AS method
    FROM tr_items
)
