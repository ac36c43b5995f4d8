WITH {candles}, {snapshots},
base AS (
    SELECT portfolio_id, arg_min(portfolio_value_usd, date) AS base_value, min(date) AS base_date
    FROM snapshots WHERE portfolio_value_usd IS NOT NULL AND portfolio_value_usd <> 0 GROUP BY portfolio_id
)
SELECT s.portfolio_id, s.date, b.base_value,
       CASE WHEN s.date >= b.base_date THEN (s.portfolio_value_usd / b.base_value - 1) * 100 END AS growth_pct
FROM snapshots s LEFT JOIN base b USING (portfolio_id)
