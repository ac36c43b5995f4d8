WITH {spot}
SELECT portfolio_id, id, "timestamp", source, type, amount_btc, amount_usd, exchange_rate, fee_btc, fee_usd, notes,
       amount_btc * p - amount_usd AS total_return,
       CASE WHEN amount_usd = 0 THEN CASE WHEN amount_btc * p - amount_usd IS NOT NULL THEN 0.0 END
            ELSE (amount_btc * p - amount_usd) / amount_usd * 100 END AS total_return_pct
FROM ledger_txns LEFT JOIN p ON TRUE
WHERE source IN ('Strike', 'Coinbase') AND type IN ('Buy', 'Sell')
  AND "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2024-12-31 23:59:59.999999+00'
