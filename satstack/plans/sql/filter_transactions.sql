SELECT portfolio_id, id, "timestamp", source, type, amount_btc, amount_usd, exchange_rate, fee_btc, fee_usd, notes
FROM ledger_txns
WHERE source IN ('Gemini', 'Exodus') AND type IN ('Buy', 'Receive', 'Send')
  AND "timestamp" >= TIMESTAMPTZ '2023-06-01 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2025-06-30 23:59:59.999999+00'
