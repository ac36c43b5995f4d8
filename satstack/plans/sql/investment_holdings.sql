WITH i AS (
    SELECT a.portfolio_id, t.account_id, upper(trim(t.symbol)) AS symbol, lower(trim(t.action)) AS act, t.quantity, t.amount
    FROM invest_txns t JOIN fin_accounts a USING (account_id)
    WHERE upper(trim(t.symbol)) IS DISTINCT FROM 'BTC' AND t.symbol IS NOT NULL
),
m AS (
    SELECT *, CASE WHEN act IN ('buy', 'reinvest shares') THEN 'buy' WHEN act = 'sell' THEN 'sell'
                   WHEN act = 'stock split' THEN 'split' WHEN act = 'staking reward' THEN 'reward' ELSE 'other' END AS action
    FROM i
),
agg AS (
    SELECT portfolio_id, account_id, symbol,
           CAST(coalesce(sum(CAST(CASE WHEN action IN ('buy', 'reward', 'split') THEN quantity WHEN action = 'sell' THEN -quantity END AS DECIMAL(28,8))), 0) AS DOUBLE) AS quantity,
           CAST(coalesce(sum(CAST(CASE WHEN action = 'buy' THEN -amount END AS DECIMAL(28,8))), 0) AS DOUBLE) AS cost_basis_usd
    FROM m GROUP BY ALL
),
lc AS (SELECT symbol, arg_max(close, (date, close)) AS last_close FROM asset_prices WHERE date <= DATE '2025-12-31' GROUP BY symbol)
SELECT portfolio_id, account_id, symbol, quantity, cost_basis_usd, last_close, quantity * last_close AS market_value_usd,
       quantity * last_close - cost_basis_usd AS unrealized_return_usd
FROM agg LEFT JOIN lc USING (symbol)
