WITH {candles}, {bank}, {inflation}
SELECT * FROM inflation
