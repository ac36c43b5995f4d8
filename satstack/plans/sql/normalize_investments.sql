SELECT a.portfolio_id, t.account_id, t.trade_date AS date, upper(trim(t.symbol)) AS symbol, t.description AS asset_name,
       CASE lower(trim(t.action))
           WHEN 'buy' THEN 'buy' WHEN 'reinvest shares' THEN 'buy' WHEN 'sell' THEN 'sell'
           WHEN 'qualified dividend' THEN 'dividend' WHEN 'cash dividend' THEN 'dividend' WHEN 'bank interest' THEN 'interest'
           WHEN 'moneylink deposit' THEN 'contribution' WHEN 'moneylink withdrawal' THEN 'withdrawal'
           WHEN 'service fee' THEN 'fee' WHEN 'stock split' THEN 'split' WHEN 'staking reward' THEN 'reward'
           ELSE 'other' END AS action,
       t.quantity, t.price AS price_per_unit, t.fees, t.amount AS amount_usd
FROM invest_txns t JOIN fin_accounts a USING (account_id)
WHERE upper(trim(t.symbol)) IS DISTINCT FROM 'BTC'
