SELECT CAST(to_timestamp("timestamp") AT TIME ZONE 'UTC' AS DATE) AS date,
       arg_max(close, ("timestamp", close)) AS close,
       count(DISTINCT "timestamp") AS candle_count, max("timestamp") AS last_timestamp
FROM candles_15m WHERE pair = 'XXBTZUSD' GROUP BY 1
