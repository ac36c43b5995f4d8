-- Stored daily candles: complete entries of good OHLC pages, first seen wins.
candle_pages AS (
    SELECT request_id, fetched_at, pair, json(body) AS j
    FROM price_pages
    WHERE endpoint = 'OHLC' AND status_code = 200 AND json_valid(body)
),
candle_good AS (
    SELECT request_id, fetched_at, pair,
           json_transform(json_extract(j, '$.result.' || pair), '[["VARCHAR"]]') AS l
    FROM candle_pages
    WHERE coalesce(json_array_length(json_extract(j, '$.error')), 0) = 0
),
candle_entries AS (
    SELECT request_id, fetched_at, pair, len(l) AS size, unnest(range(len(l))) AS pos, l
    FROM candle_good WHERE l IS NOT NULL
),
candle_kept AS (
    SELECT request_id, fetched_at, pair, pos,
           TRY_CAST(l[pos + 1][1] AS DOUBLE)::BIGINT AS ts,
           TRY_CAST(l[pos + 1][2] AS DOUBLE) AS open, TRY_CAST(l[pos + 1][3] AS DOUBLE) AS high,
           TRY_CAST(l[pos + 1][4] AS DOUBLE) AS low, TRY_CAST(l[pos + 1][5] AS DOUBLE) AS close,
           TRY_CAST(l[pos + 1][6] AS DOUBLE) AS vwap, TRY_CAST(l[pos + 1][7] AS DOUBLE) AS volume,
           TRY_CAST(l[pos + 1][8] AS DOUBLE)::BIGINT AS trade_count
    FROM candle_entries WHERE pos < size - 1
),
candles AS (
    SELECT * FROM candle_kept WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pair, ts ORDER BY fetched_at, request_id, pos) = 1
),
closes AS (
    SELECT CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS date, arg_min(close, ts) AS close
    FROM candles WHERE pair = 'XXBTZUSD' GROUP BY 1
)
