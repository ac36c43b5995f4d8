-- Account balances, investment value history and daily net worth (2024-01-01 .. 2025-12-31).
nw_bal_rows AS (
    SELECT t.account_id, t.posted_date AS date, CASE WHEN a.account_type = 'credit_card' THEN -t.amount ELSE t.amount END AS amount
    FROM bank_txns t JOIN fin_accounts a USING (account_id)
),
nw_bal_day AS (SELECT account_id, date, sum(CAST(amount AS DECIMAL(20,2))) AS chg FROM nw_bal_rows GROUP BY ALL),
nw_bal_spine AS (
    SELECT account_id, CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM nw_bal_rows GROUP BY account_id
),
nw_bal AS (
    SELECT s.account_id, s.date,
           sum(coalesce(d.chg, 0)) OVER (PARTITION BY s.account_id ORDER BY s.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bal
    FROM nw_bal_spine s LEFT JOIN nw_bal_day d USING (account_id, date)
),
nw_cash AS (
    SELECT a.portfolio_id, b.date,
           coalesce(sum(CASE WHEN a.account_type IN ('checking', 'savings', 'hysa') THEN b.bal END), 0) AS cash,
           coalesce(sum(CASE WHEN a.account_type = 'credit_card' THEN b.bal END), 0) AS card
    FROM nw_bal b JOIN fin_accounts a USING (account_id) WHERE b.date >= DATE '2024-01-01' GROUP BY ALL
),
nw_inv_rows AS (
    SELECT a.portfolio_id, upper(trim(t.symbol)) AS symbol, t.trade_date AS date,
           CASE WHEN lower(trim(t.action)) IN ('buy', 'reinvest shares', 'stock split', 'staking reward') THEN t.quantity
                WHEN lower(trim(t.action)) = 'sell' THEN -t.quantity END AS dq
    FROM invest_txns t JOIN fin_accounts a USING (account_id)
    WHERE t.symbol IS NOT NULL AND upper(trim(t.symbol)) <> 'BTC'
),
nw_inv_d AS (SELECT portfolio_id, symbol, date, sum(CAST(dq AS DECIMAL(28,8))) AS dq FROM nw_inv_rows GROUP BY ALL),
nw_inv_days AS (
    SELECT portfolio_id, symbol, CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM nw_inv_d GROUP BY portfolio_id, symbol
),
nw_pos AS (
    SELECT s.portfolio_id, s.symbol, s.date,
           sum(coalesce(d.dq, 0)) OVER (PARTITION BY s.portfolio_id, s.symbol ORDER BY s.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS qty
    FROM nw_inv_days s LEFT JOIN nw_inv_d d USING (portfolio_id, symbol, date)
),
nw_px AS (SELECT symbol, date, max(close) AS close FROM asset_prices GROUP BY ALL),
nw_priced AS (SELECT p.*, x.close FROM nw_pos p ASOF LEFT JOIN nw_px x ON p.symbol = x.symbol AND p.date >= x.date),
nw_inv AS (
    SELECT portfolio_id, date, CAST(sum(coalesce(CAST(CAST(qty AS DOUBLE) * close AS DECIMAL(38,10)), 0)) AS DOUBLE) AS inv
    FROM nw_priced GROUP BY ALL
),
nw_days AS (
    SELECT portfolio_id, CAST(unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT DISTINCT portfolio_id FROM fin_accounts)
),
nw_base AS (
    SELECT d.portfolio_id, d.date, CAST(coalesce(c.cash, 0) AS DOUBLE) AS cash_usd, CAST(-coalesce(c.card, 0) AS DOUBLE) AS card_debt_usd,
           coalesce(i.inv, 0.0) AS investment_usd, coalesce(s.portfolio_value_usd, 0.0) AS bitcoin_usd
    FROM nw_days d LEFT JOIN nw_cash c USING (portfolio_id, date) LEFT JOIN nw_inv i USING (portfolio_id, date)
    LEFT JOIN snapshots s USING (portfolio_id, date)
),
net_worth AS (
    SELECT *, cash_usd + investment_usd + bitcoin_usd - card_debt_usd AS total_net_worth FROM nw_base
)
