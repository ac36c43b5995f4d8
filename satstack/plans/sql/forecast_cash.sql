WITH {candles},
{bank},
{recurring},
{snapshots},
{networth},
due AS (
    SELECT r.*, greatest(next_expected_date + CAST(i * gap_days AS INTEGER), DATE '2026-01-01') AS date
    FROM recurring r JOIN fin_accounts a USING (account_id), range(0, 20) t(i)
    WHERE a.account_type IN ('checking', 'savings', 'hysa') AND next_expected_date >= DATE '2025-12-29' AND next_expected_date + CAST(i * gap_days AS INTEGER) <= DATE '2026-03-31'
),
other AS (
    SELECT s.portfolio_id, month(s.date) AS m, sum(CASE WHEN s.direction = 'in' THEN s.size ELSE -s.size END) AS total
    FROM (SELECT b.portfolio_id, b.account_id, b.account_type, b.date, CASE WHEN amount > 0 THEN 'in' ELSE 'out' END AS direction, abs(amount) AS size,
                 trim(regexp_replace(regexp_replace(lower(description), '[0-9]', '', 'g'), '\s+', ' ', 'g')) AS merchant FROM bank b) s
    WHERE s.account_type IN ('checking', 'savings', 'hysa') AND year(s.date) = 2025
      AND NOT EXISTS (SELECT 1 FROM due d WHERE d.account_id = s.account_id AND d.direction = s.direction AND d.merchant = s.merchant)
    GROUP BY ALL
),
days AS (
    SELECT portfolio_id, CAST(unnest(generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-03-31', INTERVAL 1 DAY)) AS DATE) AS date
    FROM (SELECT DISTINCT portfolio_id FROM fin_accounts)
),
parts AS (
    SELECT d.portfolio_id, d.date,
           coalesce((SELECT sum(typical_amount) FROM due u WHERE u.portfolio_id = d.portfolio_id AND u.date = d.date AND u.direction = 'in'), 0.0) AS expected_in,
           coalesce((SELECT sum(typical_amount) FROM due u WHERE u.portfolio_id = d.portfolio_id AND u.date = d.date AND u.direction = 'out'), 0.0) AS expected_out,
           coalesce((SELECT total FROM other o WHERE o.portfolio_id = d.portfolio_id AND o.m = month(d.date)), 0.0) / day(last_day(d.date)) AS other_change,
           coalesce((SELECT CAST(cash AS DOUBLE) FROM nw_cash c WHERE c.portfolio_id = d.portfolio_id AND c.date = DATE '2025-12-31'), 0.0) AS start
    FROM days d
),
projected AS (
    SELECT *, start + sum(expected_in - expected_out + other_change) OVER (PARTITION BY portfolio_id ORDER BY date) AS projected_cash FROM parts
)
SELECT portfolio_id, date, expected_in, expected_out, other_change, projected_cash,
       greatest(min(projected_cash) OVER (PARTITION BY portfolio_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0) AS affordable_usd
FROM projected
