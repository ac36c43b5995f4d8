WITH {exports}
SELECT upload_id, row_no, portfolio_id, id, "timestamp", source, type, amount_btc, amount_usd, exchange_rate, fee_btc, fee_usd, notes
FROM exports WHERE source = 'CashApp' AND reason IS NULL
