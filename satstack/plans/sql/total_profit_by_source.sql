WITH {spot},
names AS (SELECT unnest(['Coinbase','Gemini','Exodus','IBIT','Strike']) AS source),
grid AS (SELECT portfolio_id, source FROM (SELECT DISTINCT portfolio_id FROM ledger_txns), names),
agg AS (
    SELECT portfolio_id, source,
        coalesce(sum(CAST(CASE WHEN amount_btc IS NOT NULL AND amount_usd IS NOT NULL THEN
            (CASE WHEN type = 'Buy' THEN 1 WHEN type = 'Sell' THEN -1
                  WHEN source = 'Strike' AND type = 'Send' AND notes IS DISTINCT FROM 'Send to Cold Storage' THEN -1 ELSE 0 END) * amount_btc END AS DECIMAL(28,8))), 0) AS sb,
        coalesce(sum(CAST(CASE WHEN amount_btc IS NOT NULL AND amount_usd IS NOT NULL THEN
            (CASE WHEN type = 'Buy' THEN 1 WHEN type = 'Sell' THEN -1
                  WHEN source = 'Strike' AND type = 'Send' AND notes IS DISTINCT FROM 'Send to Cold Storage' THEN -1 ELSE 0 END) * amount_usd END AS DECIMAL(28,8))), 0) AS su
    FROM ledger_txns GROUP BY portfolio_id, source
)
SELECT g.portfolio_id, g.source, coalesce(p * CAST(a.sb AS DOUBLE) - CAST(a.su AS DOUBLE), 0.0) AS profit_usd
FROM grid g LEFT JOIN agg a USING (portfolio_id, source) LEFT JOIN p ON TRUE
