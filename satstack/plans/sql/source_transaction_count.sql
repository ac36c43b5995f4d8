SELECT portfolio_id, source, lower(source) AS source_id, count(*) AS transaction_count FROM ledger_txns GROUP BY portfolio_id, source
