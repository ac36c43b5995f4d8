SELECT portfolio_id,
       strftime(make_timestamp(((epoch_us("timestamp") + 450000000) // 900000000) * 900000000), '%Y-%m') AS month,
       count(*) AS buy_count,
       CAST(coalesce(sum(CAST(amount_usd AS DECIMAL(28,8))), 0) AS DOUBLE) AS usd_spent,
       CAST(coalesce(sum(CAST(amount_btc AS DECIMAL(28,8))), 0) AS DOUBLE) AS btc_bought,
       CASE WHEN coalesce(sum(CAST(amount_btc AS DECIMAL(28,8))), 0) <> 0
            THEN CAST(coalesce(sum(CAST(amount_usd AS DECIMAL(28,8))), 0) AS DOUBLE) / CAST(sum(CAST(amount_btc AS DECIMAL(28,8))) AS DOUBLE) END AS avg_price_usd
FROM ledger_txns WHERE type = 'Buy' AND "timestamp" IS NOT NULL
GROUP BY ALL
