WITH {candles},
{bank},
{spot}
SELECT b.account_id, b.date, b.description, b.amount, b.n,
       CASE WHEN p <> 0 THEN abs(amount) / p END AS btc_at_spot,
       CASE WHEN cl.close <> 0 THEN abs(amount) / cl.close END * p AS usd_at_spot_of_historical_btc
FROM bank b LEFT JOIN closes cl USING (date), p
