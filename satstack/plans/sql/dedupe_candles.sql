SELECT pair, "timestamp", any_value(open) AS open, any_value(high) AS high, any_value(low) AS low, any_value(close) AS close,
       any_value(vwap) AS vwap, any_value(volume) AS volume, any_value(trade_count) AS trade_count, count(*) AS copies
FROM candles_1m GROUP BY pair, "timestamp"
