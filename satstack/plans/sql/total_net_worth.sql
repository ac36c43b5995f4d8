WITH {candles}, {snapshots}, {networth}
SELECT portfolio_id, date AS as_of_date, total_net_worth, cash_usd, investment_usd, bitcoin_usd, card_debt_usd
FROM net_worth QUALIFY row_number() OVER (PARTITION BY portfolio_id ORDER BY date DESC) = 1
