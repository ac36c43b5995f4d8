WITH q AS (SELECT "timestamp" AS qh, max(close) AS close FROM candles_15m WHERE pair = 'XXBTZUSD' GROUP BY 1),
bf AS (
    SELECT coalesce(l.exchange_rate, q.close) AS r
    FROM ledger_txns l LEFT JOIN q ON q.qh = ((epoch_us(l."timestamp") + 450000000) // 900000000) * 900
),
checks AS (
    SELECT 'ledger_repeated_rows' AS "check", CAST((SELECT count(*) FROM ledger_txns) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ledger_txns)) AS DOUBLE) AS value
    UNION ALL SELECT 'ledger_conflicting_ids', CAST(count(*) AS DOUBLE) FROM (
        SELECT portfolio_id, source, id FROM (SELECT DISTINCT * FROM ledger_txns) GROUP BY ALL HAVING count(*) > 1)
    UNION ALL SELECT 'ledger_null_amounts', CAST(count(*) FILTER (WHERE amount_btc IS NULL OR amount_usd IS NULL) AS DOUBLE) FROM ledger_txns
    UNION ALL SELECT 'ledger_null_timestamps', CAST(count(*) FILTER (WHERE "timestamp" IS NULL) AS DOUBLE) FROM ledger_txns
    UNION ALL SELECT 'ledger_out_of_range', CAST(count(*) FILTER (WHERE "timestamp" < TIMESTAMPTZ '2009-01-03 00:00:00+00' OR "timestamp" > TIMESTAMPTZ '2026-01-01 00:00:00+00') AS DOUBLE) FROM ledger_txns
    UNION ALL SELECT 'ledger_missing_rate', coalesce(count(*) FILTER (WHERE r IS NULL) / count(*), 0.0) FROM bf
    UNION ALL SELECT 'bank_repeated_rows', CAST((SELECT count(*) FROM bank_txns) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bank_txns)) AS DOUBLE)
    UNION ALL SELECT 'bank_null_amounts', CAST(count(*) FILTER (WHERE amount IS NULL) AS DOUBLE) FROM bank_txns
    UNION ALL SELECT 'invest_repeated_rows', CAST((SELECT count(*) FROM invest_txns) - (SELECT count(*) FROM (SELECT DISTINCT * FROM invest_txns)) AS DOUBLE)
    UNION ALL SELECT 'invest_null_amounts', CAST(count(*) FILTER (WHERE amount IS NULL) AS DOUBLE) FROM invest_txns
)
SELECT "check", value, CASE WHEN value = 0 THEN 'pass' ELSE 'fail' END AS status FROM checks
