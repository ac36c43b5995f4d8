WITH {spot},
agg AS (
    SELECT portfolio_id, source,
        coalesce(sum(CAST(CASE WHEN amount_btc IS NOT NULL AND amount_usd IS NOT NULL THEN
            (CASE WHEN type = 'Buy' THEN 1 WHEN type = 'Sell' THEN -1 ELSE 0 END) * amount_btc END AS DECIMAL(28,8))), 0) AS sb,
        coalesce(sum(CAST(CASE WHEN amount_btc IS NOT NULL AND amount_usd IS NOT NULL THEN
            (CASE WHEN type = 'Buy' THEN 1 WHEN type = 'Sell' THEN -1 ELSE 0 END) * amount_usd END AS DECIMAL(28,8))), 0) AS su
    FROM ledger_txns GROUP BY portfolio_id, source
)
SELECT portfolio_id, source, p * CAST(sb AS DOUBLE) - CAST(su AS DOUBLE) AS profit_usd FROM agg LEFT JOIN p ON TRUE
