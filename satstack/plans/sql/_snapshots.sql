-- Daily snapshots as of 2026-01-01; needs the closes CTE.
snap_rows AS (
    SELECT portfolio_id,
           CAST(make_timestamp(((epoch_us("timestamp") + 450000000) // 900000000) * 900000000) AS DATE) AS date,
           type, notes, amount_btc, amount_usd
    FROM ledger_txns WHERE "timestamp" IS NOT NULL
),
snap_act AS (
    SELECT portfolio_id, date, count(*) AS transaction_count,
           sum(CAST(CASE WHEN type = 'Buy' THEN amount_btc END AS DECIMAL(28,8))) AS bb,
           sum(CAST(CASE WHEN type = 'Buy' THEN amount_usd END AS DECIMAL(28,8))) AS us,
           sum(CAST(CASE WHEN type = 'Buy' THEN amount_btc WHEN type = 'Sell' THEN -amount_btc
                         WHEN type = 'Send' AND notes <> 'Send to Cold Storage' THEN -amount_btc
                         ELSE 0.0 END AS DECIMAL(28,8))) AS nb
    FROM snap_rows GROUP BY portfolio_id, date
),
snap_spine AS (
    SELECT portfolio_id, CAST(unnest(generate_series(CAST(first_date AS TIMESTAMP), TIMESTAMP '2026-01-01', INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT portfolio_id, min(date) AS first_date FROM snap_act GROUP BY portfolio_id)
    WHERE first_date <= DATE '2026-01-01'
),
snap_daily AS (
    SELECT s.portfolio_id, s.date, coalesce(a.transaction_count, 0) AS transaction_count,
           coalesce(a.bb, 0) AS bb, coalesce(a.us, 0) AS us, coalesce(a.nb, 0) AS nb
    FROM snap_spine s LEFT JOIN snap_act a USING (portfolio_id, date)
),
snap_cum AS (
    SELECT *, sum(nb) OVER w AS cb, sum(us) OVER w AS cc
    FROM snap_daily WINDOW w AS (PARTITION BY portfolio_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
snap_val AS (
    SELECT c.*, cl.close AS closing_price_usd, CAST(c.cb AS DOUBLE) * cl.close AS portfolio_value_usd
    FROM snap_cum c LEFT JOIN closes cl USING (date)
),
snapshots AS (
    SELECT portfolio_id, date, CAST(transaction_count AS BIGINT) AS transaction_count,
           CAST(bb AS DOUBLE) AS btc_bought_today, CAST(us AS DOUBLE) AS usd_spent_today,
           CAST(nb AS DOUBLE) AS net_btc_change, CAST(us AS DOUBLE) AS net_cost_basis_change,
           CAST(cb AS DOUBLE) AS cumulative_btc_holdings, CAST(cc AS DOUBLE) AS cumulative_cost_basis,
           closing_price_usd, portfolio_value_usd,
           CASE WHEN lag(portfolio_value_usd) OVER (PARTITION BY portfolio_id ORDER BY date) <> 0
                THEN (portfolio_value_usd - lag(portfolio_value_usd) OVER (PARTITION BY portfolio_id ORDER BY date))
                     / lag(portfolio_value_usd) OVER (PARTITION BY portfolio_id ORDER BY date) * 100 END AS daily_return_pct,
           strftime(date, '%Y-%m-%d') AS snapshot_id
    FROM snap_val
)
