SELECT DISTINCT source,
       CASE WHEN source IN ('Gemini','Coinbase','Strike','CashApp') THEN 'Exchange'
            WHEN source IN ('Sparrow','Exodus') THEN 'Wallet' WHEN source = 'IBIT' THEN 'Brokerage' ELSE 'Unknown' END AS source_type,
       lower(source) AS source_id
FROM ledger_txns
