WITH {candles}, {bank}
SELECT portfolio_id, 'bitcoin' AS domain,
       CAST(make_timestamp(((epoch_us("timestamp") + 450000000) // 900000000) * 900000000) AS DATE) AS date,
       amount_usd, amount_btc AS btc_equivalent
FROM ledger_txns
UNION ALL
SELECT b.portfolio_id, 'bank', b.date, b.amount, CASE WHEN cl.close <> 0 THEN abs(b.amount) / cl.close END
FROM bank b LEFT JOIN closes cl USING (date)
UNION ALL
SELECT a.portfolio_id, 'investment', t.trade_date, t.amount, CASE WHEN cl.close <> 0 THEN abs(t.amount) / cl.close END
FROM invest_txns t JOIN fin_accounts a USING (account_id) LEFT JOIN closes cl ON cl.date = t.trade_date
WHERE upper(trim(t.symbol)) IS DISTINCT FROM 'BTC'
