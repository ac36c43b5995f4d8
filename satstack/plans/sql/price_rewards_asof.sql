WITH {transfers},
r AS (SELECT DISTINCT portfolio_id, eid, timestampms FROM transfers WHERE type = 'Reward'),
c AS (SELECT DISTINCT "timestamp" AS candle_timestamp, close FROM candles_1m WHERE pair = 'XXBTZUSD')
SELECT r.portfolio_id, r.eid, r.timestampms, c.candle_timestamp, c.close AS exchange_rate
FROM r ASOF LEFT JOIN c ON r.timestampms // 1000 <= c.candle_timestamp
