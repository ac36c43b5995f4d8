WITH {candles}
SELECT request_id, fetched_at, pair, ts AS "timestamp", close FROM candles
