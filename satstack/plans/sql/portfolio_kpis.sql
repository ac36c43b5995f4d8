WITH {spot},
agg AS (
    SELECT portfolio_id,
        coalesce(sum(CAST(CASE WHEN source = 'IBIT' OR (source = 'Sparrow' AND type = 'Receive') THEN amount_btc END AS DECIMAL(28,8))), 0) AS h,
        coalesce(sum(CAST(CASE WHEN amount_btc IS NOT NULL AND amount_usd IS NOT NULL AND source IN ('Coinbase','Gemini','Exodus','IBIT','Strike') THEN
            (CASE WHEN type = 'Buy' THEN 1 WHEN type = 'Sell' THEN -1
                  WHEN source = 'Strike' AND type = 'Send' AND notes IS DISTINCT FROM 'Send to Cold Storage' THEN -1 ELSE 0 END) * amount_btc END AS DECIMAL(28,8))), 0) AS sb,
        coalesce(sum(CAST(CASE WHEN amount_btc IS NOT NULL AND amount_usd IS NOT NULL AND source IN ('Coinbase','Gemini','Exodus','IBIT','Strike') THEN
            (CASE WHEN type = 'Buy' THEN 1 WHEN type = 'Sell' THEN -1
                  WHEN source = 'Strike' AND type = 'Send' AND notes IS DISTINCT FROM 'Send to Cold Storage' THEN -1 ELSE 0 END) * amount_usd END AS DECIMAL(28,8))), 0) AS su,
        coalesce(sum(CAST(CASE WHEN type = 'Buy' THEN amount_usd END AS DECIMAL(28,8))), 0) AS cost,
        coalesce(sum(CAST(CASE WHEN type = 'Buy' THEN amount_btc END AS DECIMAL(28,8))), 0) AS buy_btc,
        coalesce(sum(CAST(fee_usd AS DECIMAL(28,8))), 0) AS fees
    FROM ledger_txns GROUP BY portfolio_id
)
SELECT portfolio_id, p AS spot_price, CAST(h AS DOUBLE) AS total_btc_holdings, CAST(h AS DOUBLE) * p AS total_portfolio_value,
       p * CAST(sb AS DOUBLE) - CAST(su AS DOUBLE) AS total_usd_profit, CAST(cost AS DOUBLE) AS total_cost_basis,
       CASE WHEN buy_btc > 0 THEN CAST(cost AS DOUBLE) / CAST(buy_btc AS DOUBLE) ELSE 0.0 END AS average_purchase_price,
       CAST(fees AS DOUBLE) AS total_fees_paid,
       CASE WHEN cost > 0 THEN (CAST(h AS DOUBLE) * p - CAST(cost AS DOUBLE)) / CAST(cost AS DOUBLE) * 100 ELSE 0.0 END AS overall_return_percentage
FROM agg LEFT JOIN p ON TRUE
