WITH {candles}, {snapshots}
SELECT portfolio_id, date, portfolio_value_usd, cumulative_cost_basis,
       portfolio_value_usd - cumulative_cost_basis AS profit_usd,
       CASE WHEN cumulative_cost_basis <> 0 THEN (portfolio_value_usd - cumulative_cost_basis) / cumulative_cost_basis * 100 END AS return_pct
FROM snapshots
