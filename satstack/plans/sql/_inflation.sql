-- Monthly spending and the personal inflation grid; needs the bank fragment.
sp_month AS (
    SELECT portfolio_id, category, strftime(date, '%Y-%m') AS month,
           CAST(sum(CAST(abs(amount) AS DECIMAL(20,2))) AS DOUBLE) AS total_spent,
           coalesce(CAST(sum(CAST(btc_equivalent AS DECIMAL(38,18))) AS DOUBLE), 0.0) AS btc_spent
    FROM bank_spend GROUP BY ALL
),
pi_m AS (SELECT *, CAST(month || '-01' AS DATE) AS ms FROM sp_month),
pi_bounds AS (SELECT portfolio_id, min(ms) AS first, max(ms) AS last FROM pi_m GROUP BY 1),
pi_months AS (
    SELECT portfolio_id, first, CAST(unnest(generate_series(CAST(first AS TIMESTAMP), CAST(last AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS ms
    FROM pi_bounds
),
pi_grid AS (
    SELECT mo.portfolio_id, c.category, mo.ms, mo.first, coalesce(m.total_spent, 0.0) AS ts, coalesce(m.btc_spent, 0.0) AS bs
    FROM pi_months mo JOIN (SELECT DISTINCT portfolio_id, category FROM pi_m) c USING (portfolio_id)
    LEFT JOIN pi_m m USING (portfolio_id, category, ms)
),
pi_w AS (
    SELECT *,
           CAST(sum(CAST(ts AS DECIMAL(20,2))) OVER w3 AS DOUBLE) / 3 AS cur,
           CAST(sum(CAST(bs AS DECIMAL(38,18))) OVER w3 AS DOUBLE) / 3 AS cur_btc,
           CAST(sum(CAST(ts AS DECIMAL(20,2))) OVER (PARTITION BY portfolio_id, ms) AS DOUBLE) AS mt
    FROM pi_grid
    WINDOW w3 AS (PARTITION BY portfolio_id, category ORDER BY ms ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
pi_x AS (
    SELECT *,
           CASE WHEN ms - INTERVAL 14 MONTH >= first THEN lag(cur, 12) OVER (PARTITION BY portfolio_id, category ORDER BY ms) END AS prior,
           CASE WHEN ms - INTERVAL 14 MONTH >= first THEN lag(cur_btc, 12) OVER (PARTITION BY portfolio_id, category ORDER BY ms) END AS prior_btc
    FROM pi_w
),
inflation AS (
    SELECT portfolio_id, category, strftime(ms, '%Y-%m') AS month, cur AS avg_spend_current, prior AS avg_spend_prior_year,
           CASE WHEN prior <> 0 THEN (cur - prior) / prior * 100 END AS yoy_change_pct,
           CASE WHEN mt <> 0 THEN ts / mt END AS weight_in_budget,
           CASE WHEN prior_btc <> 0 THEN (cur_btc - prior_btc) / prior_btc * 100 END AS btc_denominated_change_pct,
           category || '-' || strftime(ms, '%Y-%m') AS metric_id
    FROM pi_x
)
