WITH {candles}, {bank}, {inflation},
s AS (SELECT *, abs(amount) AS a FROM bank_spend),
means AS (SELECT portfolio_id, category, avg(a) AS m FROM s GROUP BY ALL),
firsts AS (SELECT portfolio_id, min(date) AS f FROM s GROUP BY 1),
seen AS (SELECT portfolio_id, lower(description) AS mk, min(date) AS mf FROM s WHERE description IS NOT NULL GROUP BY ALL),
spk AS (
    SELECT *, CAST(sum(CAST(ts AS DECIMAL(20,2))) OVER (PARTITION BY portfolio_id, category ORDER BY ms ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS DOUBLE) / 3 AS p3
    FROM pi_grid
)
SELECT s.portfolio_id, 'large' AS kind, s.category, s.date, s.account_id, s.description, s.n, s.a AS amount
FROM s JOIN means USING (portfolio_id, category) WHERE s.a > 2 * means.m
UNION ALL
SELECT s.portfolio_id, 'new_merchant', s.category, s.date, s.account_id, s.description, s.n, s.a
FROM s JOIN seen ON seen.portfolio_id = s.portfolio_id AND seen.mk = lower(s.description) JOIN firsts ON firsts.portfolio_id = s.portfolio_id
WHERE s.date = seen.mf AND s.date >= firsts.f + 90
UNION ALL
SELECT portfolio_id, 'spike', category, ms, NULL, NULL, NULL, ts
FROM spk WHERE ms - INTERVAL 3 MONTH >= first AND ts > 2 * p3
