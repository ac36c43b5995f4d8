WITH {candles}
SELECT request_id, CAST(pos AS INTEGER) AS pos, CAST(size AS INTEGER) AS size,
       TRY_CAST(l[pos + 1][1] AS DOUBLE)::BIGINT AS "timestamp",
       TRY_CAST(l[pos + 1][2] AS DOUBLE) AS open, TRY_CAST(l[pos + 1][3] AS DOUBLE) AS high,
       TRY_CAST(l[pos + 1][4] AS DOUBLE) AS low, TRY_CAST(l[pos + 1][5] AS DOUBLE) AS close,
       TRY_CAST(l[pos + 1][6] AS DOUBLE) AS vwap, TRY_CAST(l[pos + 1][7] AS DOUBLE) AS volume,
       TRY_CAST(l[pos + 1][8] AS DOUBLE)::BIGINT AS trade_count,
       coalesce(TRY_CAST(json_extract_string(json(p.body), '$.result.last') AS BIGINT), 0) AS last
FROM candle_entries JOIN (SELECT request_id, body FROM price_pages) p USING (request_id)
