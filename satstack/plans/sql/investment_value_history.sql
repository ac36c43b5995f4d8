WITH i AS (
    SELECT a.portfolio_id, upper(trim(t.symbol)) AS symbol, t.trade_date AS date,
           CASE WHEN lower(trim(t.action)) IN ('buy', 'reinvest shares', 'stock split', 'staking reward') THEN t.quantity
                WHEN lower(trim(t.action)) = 'sell' THEN -t.quantity END AS dq
    FROM invest_txns t JOIN fin_accounts a USING (account_id)
    WHERE t.symbol IS NOT NULL AND upper(trim(t.symbol)) <> 'BTC'
),
d AS (SELECT portfolio_id, symbol, date, sum(CAST(dq AS DECIMAL(28,8))) AS dq FROM i GROUP BY ALL),
sym_days AS (
    SELECT portfolio_id, symbol, CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM d GROUP BY portfolio_id, symbol
),
pos AS (
    SELECT s.portfolio_id, s.symbol, s.date,
           sum(coalesce(d.dq, 0)) OVER (PARTITION BY s.portfolio_id, s.symbol ORDER BY s.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS qty
    FROM sym_days s LEFT JOIN d USING (portfolio_id, symbol, date)
),
px AS (SELECT symbol, date, max(close) AS close FROM asset_prices GROUP BY ALL),
priced AS (
    SELECT p.*, x.close FROM pos p ASOF LEFT JOIN px x ON p.symbol = x.symbol AND p.date >= x.date
),
per_day AS (
    SELECT portfolio_id, date,
           sum(coalesce(CAST(CAST(qty AS DOUBLE) * close AS DECIMAL(38,10)), 0)) AS v,
           count(*) FILTER (WHERE qty <> 0) AS position_count
    FROM priced GROUP BY ALL
),
days AS (
    SELECT portfolio_id, CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM i GROUP BY portfolio_id
)
SELECT dy.portfolio_id, dy.date, coalesce(CAST(v AS DOUBLE), 0.0) AS investment_value_usd,
       CAST(coalesce(position_count, 0) AS BIGINT) AS position_count
FROM days dy LEFT JOIN per_day USING (portfolio_id, date)
