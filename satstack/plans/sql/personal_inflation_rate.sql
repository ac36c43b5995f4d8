WITH {candles}, {bank}, {inflation},
agg AS (
    SELECT portfolio_id, month,
           CAST(sum(CAST(CASE WHEN weight_in_budget IS NOT NULL AND yoy_change_pct IS NOT NULL THEN weight_in_budget * yoy_change_pct END AS DECIMAL(38,18))) AS DOUBLE) AS wx,
           CAST(sum(CAST(CASE WHEN weight_in_budget IS NOT NULL AND yoy_change_pct IS NOT NULL THEN weight_in_budget END AS DECIMAL(38,18))) AS DOUBLE) AS ws
    FROM inflation GROUP BY ALL
),
cpi AS (
    SELECT strftime(c.month, '%Y-%m') AS month, (c.cpi_index / p.cpi_index - 1) * 100 AS official
    FROM cpi_monthly c LEFT JOIN cpi_monthly p ON p.month = c.month - INTERVAL 12 MONTH
)
SELECT a.portfolio_id, a.month, CASE WHEN ws <> 0 THEN wx / ws END AS personal_rate_pct, cpi.official AS official_cpi_yoy_pct,
       CASE WHEN ws <> 0 THEN wx / ws END - cpi.official AS gap_pct
FROM agg a LEFT JOIN cpi USING (month)
