WITH {spot},
agg AS (
    SELECT portfolio_id, source,
           CAST(coalesce(sum(CAST(CASE WHEN type = 'Buy' THEN amount_btc END AS DECIMAL(28,8))), 0) AS DOUBLE) AS total_btc_purchased
    FROM ledger_txns GROUP BY portfolio_id, source
)
SELECT portfolio_id, source, total_btc_purchased, total_btc_purchased * p AS total_value_usd FROM agg LEFT JOIN p ON TRUE
