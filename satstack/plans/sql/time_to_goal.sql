WITH {candles},
{snapshots},
{networth},
ends AS (
    SELECT portfolio_id, max(total_net_worth) FILTER (WHERE date = DATE '2025-12-31') AS current_usd,
           max(total_net_worth) FILTER (WHERE date = DATE '2024-12-31') AS before_usd
    FROM net_worth GROUP BY portfolio_id
),
cases AS (
    SELECT *, (current_usd - before_usd) / 12 + additional_monthly_income AS monthly_change_usd
    FROM ends, (VALUES (100000.0::DOUBLE), (250000.0::DOUBLE)) g(goal_usd), (VALUES (0.0::DOUBLE), (2000.0::DOUBLE)) i(additional_monthly_income)
)
SELECT portfolio_id, goal_usd, additional_monthly_income, current_usd, monthly_change_usd,
       (SELECT min(date) FROM net_worth n WHERE n.portfolio_id = c.portfolio_id AND n.total_net_worth >= c.goal_usd) AS first_reached,
       CASE WHEN current_usd >= goal_usd THEN 0 WHEN monthly_change_usd > 0 THEN CAST(ceil((goal_usd - current_usd) / monthly_change_usd) AS BIGINT) END AS months_to_goal
FROM cases c
