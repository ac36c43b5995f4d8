SELECT portfolio_id, source,
       min(make_timestamp(((epoch_us("timestamp") + 450000000) // 900000000) * 900000000)) AS first_transaction_date,
       max(make_timestamp(((epoch_us("timestamp") + 450000000) // 900000000) * 900000000)) AS last_transaction_date,
       count(*) AS total_transactions,
       CAST(coalesce(sum(CAST(CASE WHEN type = 'Buy' THEN amount_btc END AS DECIMAL(28,8))), 0) AS DOUBLE) AS total_btc_purchased,
       CAST(coalesce(sum(CAST(CASE WHEN type = 'Buy' THEN amount_usd END AS DECIMAL(28,8))), 0) AS DOUBLE) AS total_usd_spent,
       TRUE AS is_active, lower(source) AS source_id, source AS source_name,
       CASE WHEN source IN ('Gemini','Coinbase','Strike','CashApp') THEN 'Exchange'
            WHEN source IN ('Sparrow','Exodus') THEN 'Wallet' WHEN source = 'IBIT' THEN 'Brokerage' ELSE 'Unknown' END AS source_type
FROM ledger_txns GROUP BY portfolio_id, source
