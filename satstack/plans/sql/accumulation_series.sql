WITH {candles}, {snapshots}
SELECT portfolio_id, date, cumulative_btc_holdings, cumulative_cost_basis FROM snapshots
