WITH {candles}, {snapshots}, {bank}, {networth},
wk AS (
    SELECT portfolio_id, CAST(date_trunc('week', date) AS DATE) AS week_start, arg_max(total_net_worth, date) AS last
    FROM net_worth GROUP BY ALL
),
wk2 AS (SELECT *, last - lag(last) OVER (PARTITION BY portfolio_id ORDER BY week_start) AS chg FROM wk),
sp AS (
    SELECT portfolio_id, CAST(date_trunc('week', date) AS DATE) AS week_start, sum(CAST(abs(amount) AS DECIMAL(20,2))) AS sp
    FROM bank_spend GROUP BY ALL
),
inc AS (
    SELECT portfolio_id, CAST(date_trunc('week', date) AS DATE) AS week_start, sum(CAST(amount AS DECIMAL(20,2))) AS inc
    FROM bank_cls WHERE is_income AND amount > 0 AND NOT is_transfer GROUP BY ALL
),
ed AS (
    SELECT x.key, x.field, x.value FROM edit_log x
    JOIN (SELECT key, field, max(edit_seq) AS s FROM edit_log WHERE entity = 'transaction' GROUP BY key, field) m
      ON x.key = m.key AND x.field = m.field AND x.edit_seq = m.s
    WHERE x.entity = 'transaction' AND x.field = 'flagged'
),
fl AS (
    SELECT l.portfolio_id,
           CAST(date_trunc('week', CAST(make_timestamp(((epoch_us(l."timestamp") + 450000000) // 900000000) * 900000000) AS DATE)) AS DATE) AS week_start,
           count(*) AS n
    FROM ledger_txns l JOIN ed ON ed.key = l.id
    WHERE coalesce(lower(trim(ed.value)) = 'true', FALSE) AND l."timestamp" IS NOT NULL
    GROUP BY ALL
)
SELECT w.portfolio_id, w.week_start, w.chg AS net_worth_change_usd,
       coalesce(CAST(sp AS DOUBLE), 0.0) AS spend_usd, coalesce(CAST(inc AS DOUBLE), 0.0) AS income_usd,
       CASE WHEN coalesce(CAST(inc AS DOUBLE), 0.0) <> 0
            THEN (coalesce(CAST(inc AS DOUBLE), 0.0) - coalesce(CAST(sp AS DOUBLE), 0.0)) / CAST(inc AS DOUBLE) * 100 END AS savings_rate_pct,
       CAST(coalesce(fl.n, 0) AS BIGINT) AS flagged_count
FROM wk2 w LEFT JOIN sp USING (portfolio_id, week_start) LEFT JOIN inc USING (portfolio_id, week_start)
LEFT JOIN fl USING (portfolio_id, week_start)
