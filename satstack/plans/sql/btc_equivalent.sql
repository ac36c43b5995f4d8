WITH {candles}, {bank}
SELECT b.account_id, b.date, b.description, b.amount, b.n, cl.close AS close_usd,
       CASE WHEN cl.close <> 0 THEN abs(b.amount) / cl.close END AS btc_equivalent
FROM bank b LEFT JOIN closes cl USING (date)
