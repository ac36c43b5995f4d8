WITH {candles}, {snapshots}
SELECT * FROM snapshots
