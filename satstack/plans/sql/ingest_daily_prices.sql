WITH {candles}
SELECT pair, ts AS "timestamp", strftime(CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE), '%Y-%m-%d') AS date,
       open, high, low, close, vwap, volume, trade_count
FROM candles
