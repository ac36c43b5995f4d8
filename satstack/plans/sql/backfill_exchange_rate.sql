WITH q AS (SELECT "timestamp" AS qh, max(close) AS close FROM candles_15m WHERE pair = 'XXBTZUSD' GROUP BY 1),
l AS (SELECT *, ((epoch_us("timestamp") + 450000000) // 900000000) * 900000000 AS rus FROM ledger_txns)
SELECT portfolio_id, id, "timestamp", source, type, amount_btc, amount_usd,
       coalesce(exchange_rate, q.close) AS exchange_rate, fee_btc, fee_usd, notes, make_timestamp(rus) AS rounded_timestamp
FROM l LEFT JOIN q ON q.qh = l.rus // 1000000
