WITH {candles},
{snapshots},
{networth},
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS date),
btc_close AS (SELECT d.date, c.close FROM days d ASOF LEFT JOIN closes c ON d.date >= c.date),
held AS (
    SELECT portfolio_id, 'bitcoin' AS domain, 'BTC' AS asset, date, cumulative_btc_holdings AS qty, b.close
    FROM snapshots JOIN btc_close b USING (date) WHERE portfolio_id IN (SELECT portfolio_id FROM fin_accounts)
    UNION ALL
    SELECT portfolio_id, 'investment', symbol, date, CAST(qty AS DOUBLE), close FROM nw_priced
),
moved AS (
    SELECT n.portfolio_id, n.domain, n.date, sum(p.qty * p.close) AS base, sum(p.qty * n.close) AS now
    FROM held n JOIN held p ON p.portfolio_id = n.portfolio_id AND p.domain = n.domain AND p.asset = n.asset AND p.date = n.date - 1
    WHERE p.qty > 0 AND p.close IS NOT NULL AND n.date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31' GROUP BY ALL
),
growth AS (SELECT portfolio_id, domain, strftime(date, '%Y-%m') AS month, ln(now / base) AS g FROM moved WHERE base >= 0.01),
grid AS (
    SELECT portfolio_id, domain, strftime(m, '%Y-%m') AS month
    FROM (SELECT DISTINCT portfolio_id FROM fin_accounts), (VALUES ('bitcoin'), ('investment')) d(domain),
         (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH)) AS m)
)
SELECT portfolio_id, domain, month,
       (SELECT exp(sum(g)) * 100 - 100 FROM growth w WHERE w.portfolio_id = grid.portfolio_id AND w.domain = grid.domain AND w.month = grid.month) AS return_pct,
       (SELECT exp(sum(g)) * 100 - 100 FROM growth w WHERE w.portfolio_id = grid.portfolio_id AND w.domain = grid.domain AND w.month <= grid.month) AS cumulative_return_pct,
       (SELECT count(*) FROM growth w WHERE w.portfolio_id = grid.portfolio_id AND w.domain = grid.domain AND w.month = grid.month) AS days_counted
FROM grid
