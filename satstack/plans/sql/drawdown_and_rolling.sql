WITH {candles}, {snapshots},
dd AS (
    SELECT portfolio_id, date, portfolio_value_usd,
           max(portfolio_value_usd) OVER (PARTITION BY portfolio_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak_value_usd,
           avg(portfolio_value_usd) OVER (PARTITION BY portfolio_id ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean_7
    FROM snapshots
)
SELECT portfolio_id, date, portfolio_value_usd, peak_value_usd,
       CASE WHEN peak_value_usd <> 0 THEN portfolio_value_usd / peak_value_usd - 1 END AS drawdown, rolling_mean_7
FROM dd
