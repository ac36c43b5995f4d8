WITH {candles}, {snapshots}
SELECT portfolio_id, date, portfolio_value_usd - cumulative_cost_basis AS unrealized_pnl_usd FROM snapshots
