WITH {candles}, {snapshots}, {networth},
w AS (SELECT *, lag(total_net_worth) OVER (PARTITION BY portfolio_id ORDER BY date) AS prev FROM net_worth)
SELECT portfolio_id, date, cash_usd, card_debt_usd, investment_usd, bitcoin_usd, total_net_worth,
       total_net_worth - prev AS daily_change_usd,
       CASE WHEN prev <> 0 THEN (total_net_worth - prev) / prev * 100 END AS daily_change_pct,
       CASE WHEN total_net_worth <> 0 THEN bitcoin_usd / total_net_worth * 100 END AS bitcoin_pct,
       CASE WHEN total_net_worth <> 0 THEN investment_usd / total_net_worth * 100 END AS investment_pct,
       CASE WHEN total_net_worth <> 0 THEN cash_usd / total_net_worth * 100 END AS cash_pct
FROM w
