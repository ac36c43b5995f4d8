WITH b AS (
    SELECT t.account_id, t.posted_date AS date,
           CASE WHEN a.account_type = 'credit_card' THEN -t.amount ELSE t.amount END AS amount
    FROM bank_txns t JOIN fin_accounts a USING (account_id)
),
d AS (SELECT account_id, date, sum(CAST(amount AS DECIMAL(20,2))) AS chg FROM b GROUP BY ALL),
s AS (
    SELECT account_id, CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM b GROUP BY account_id
),
r AS (
    SELECT s.account_id, s.date, coalesce(d.chg, 0) AS chg,
           sum(coalesce(d.chg, 0)) OVER (PARTITION BY s.account_id ORDER BY s.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bal
    FROM s LEFT JOIN d USING (account_id, date)
)
SELECT account_id, date, CAST(chg AS DOUBLE) AS day_change, CAST(bal AS DOUBLE) AS balance,
       CAST(date - max(CASE WHEN bal = 0 THEN date END) OVER (PARTITION BY account_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS days_since_zero
FROM r
