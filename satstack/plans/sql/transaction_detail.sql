SELECT portfolio_id, id, "timestamp", source, type, amount_btc, amount_usd, exchange_rate, fee_btc, fee_usd, notes
FROM ledger_txns WHERE id IN (SELECT key FROM edit_log WHERE entity = 'transaction')
