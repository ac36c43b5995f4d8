-- Series of payments in a steady rhythm; needs the bank fragment.
series AS (
    SELECT portfolio_id, account_id, CASE WHEN amount > 0 THEN 'in' ELSE 'out' END AS direction,
           trim(regexp_replace(regexp_replace(lower(description), '[0-9]', '', 'g'), '\s+', ' ', 'g')) AS merchant, date, abs(amount) AS size
    FROM bank WHERE description IS NOT NULL AND amount <> 0
),
amounts AS (SELECT portfolio_id, account_id, direction, merchant, list_sort(list(size)) AS sizes FROM series GROUP BY ALL),
gaps AS (
    SELECT *, date - lag(date) OVER (PARTITION BY account_id, direction, merchant ORDER BY date) AS gap
    FROM (SELECT DISTINCT account_id, direction, merchant, date FROM series)
),
rhythm AS (
    SELECT account_id, direction, merchant, count(*) AS occurrences, max(date) AS last_date, list_sort(list(gap) FILTER (WHERE gap IS NOT NULL)) AS g
    FROM gaps GROUP BY ALL HAVING count(*) >= 4
),
steady AS (SELECT *, CAST(g[(len(g) + 1) // 2] AS INTEGER) AS gap_days FROM rhythm),
recurring AS (
    SELECT portfolio_id, account_id, direction, merchant, occurrences, gap_days, sizes[(len(sizes) + 1) // 2] AS typical_amount,
           last_date, last_date + gap_days AS next_expected_date
    FROM steady JOIN amounts USING (account_id, direction, merchant)
    WHERE gap_days >= 6 AND 4 * len(list_filter(g, lambda x: abs(x - gap_days) <= 3)) >= 3 * len(g)
)
