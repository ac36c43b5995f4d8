WITH {candles}, {bank},
bankm AS (
    SELECT portfolio_id, strftime(date, '%Y-%m') AS month,
           sum(CASE WHEN is_income AND amount > 0 AND NOT is_transfer THEN CAST(amount AS DECIMAL(20,2)) END) AS inc,
           sum(CASE WHEN amount < 0 AND contains(upper(description), 'MONEYLINK') THEN CAST(abs(amount) AS DECIMAL(20,2)) END) AS contrib
    FROM bank_cls GROUP BY ALL
),
expm AS (
    SELECT portfolio_id, strftime(date, '%Y-%m') AS month, sum(CAST(abs(amount) AS DECIMAL(20,2))) AS ex
    FROM bank_spend GROUP BY ALL
),
buys AS (
    SELECT portfolio_id,
           strftime(make_timestamp(((epoch_us("timestamp") + 450000000) // 900000000) * 900000000), '%Y-%m') AS month,
           sum(CAST(amount_usd AS DECIMAL(28,8))) AS btc
    FROM ledger_txns WHERE type = 'Buy' AND "timestamp" IS NOT NULL GROUP BY ALL
),
keys AS (SELECT portfolio_id, month FROM bankm UNION SELECT portfolio_id, month FROM expm UNION SELECT portfolio_id, month FROM buys)
SELECT k.portfolio_id, k.month,
       coalesce(CAST(inc AS DOUBLE), 0.0) AS total_income, coalesce(CAST(ex AS DOUBLE), 0.0) AS total_expenses,
       coalesce(CAST(contrib AS DOUBLE), 0.0) AS investment_contributions, coalesce(CAST(btc AS DOUBLE), 0.0) AS bitcoin_purchases,
       CAST(coalesce(inc, 0) - coalesce(ex, 0) AS DOUBLE) AS net_savings,
       CASE WHEN coalesce(CAST(inc AS DOUBLE), 0.0) <> 0 THEN CAST(coalesce(inc, 0) - coalesce(ex, 0) AS DOUBLE) / CAST(inc AS DOUBLE) * 100 END AS savings_rate_pct,
       CAST(CAST(coalesce(contrib, 0) AS DECIMAL(28,8)) + CAST(coalesce(btc, 0) AS DECIMAL(28,8)) AS DOUBLE) AS total_allocation_to_assets
FROM keys k LEFT JOIN bankm USING (portfolio_id, month) LEFT JOIN expm USING (portfolio_id, month) LEFT JOIN buys USING (portfolio_id, month)
