WITH {candles}
SELECT o.pair, CAST(coalesce(max(c.ts), 1610064000) AS BIGINT) AS watermark
FROM (SELECT DISTINCT pair FROM price_pages WHERE endpoint = 'OHLC') o LEFT JOIN candles c USING (pair)
GROUP BY o.pair
