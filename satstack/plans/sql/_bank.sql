-- Normalised bank rows with category, income and transfer flags.
bank_norm AS (
    SELECT a.portfolio_id, t.account_id, a.account_type, t.posted_date AS date,
           regexp_replace(regexp_replace(t.description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS description,
           CASE WHEN a.account_type = 'credit_card' THEN -t.amount ELSE t.amount END AS amount
    FROM bank_txns t JOIN fin_accounts a USING (account_id)
),
bank AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY account_id, date, description, amount) AS INTEGER) AS n FROM bank_norm
),
bank_cat AS (
    SELECT *, CASE
        WHEN contains(upper(description), 'TRANSFER TO') OR contains(upper(description), 'TRANSFER FROM')
          OR contains(upper(description), 'PAYMENT THANK YOU') OR contains(upper(description), 'CARD SERVICES PAYMENT')
          OR contains(upper(description), 'MONEYLINK') THEN 'transfer'
        WHEN contains(upper(description), 'PAYROLL') OR contains(upper(description), 'DIR DEP')
          OR contains(upper(description), 'INTEREST PAYMENT') THEN 'income'
        WHEN contains(upper(description), 'GROCERY') OR contains(upper(description), 'MARKET')
          OR contains(upper(description), 'FOODS') THEN 'groceries'
        WHEN contains(upper(description), 'CAFE') OR contains(upper(description), 'BISTRO')
          OR contains(upper(description), 'PIZZA') THEN 'dining'
        WHEN contains(upper(description), 'STREAMFLIX') OR contains(upper(description), 'CLOUDVAULT')
          OR contains(upper(description), 'NEWSLEAF') THEN 'subscriptions'
        WHEN contains(upper(description), 'RENT') OR contains(upper(description), 'PROPERTY MGMT') THEN 'housing'
        WHEN contains(upper(description), 'FUEL') OR contains(upper(description), 'TRANSIT')
          OR contains(upper(description), 'RIDEHOP') THEN 'transportation'
        WHEN contains(upper(description), 'CLINIC') OR contains(upper(description), 'PHARMACY') THEN 'healthcare'
        WHEN contains(upper(description), 'CINEMA') OR contains(upper(description), 'ARCADE') THEN 'entertainment'
        WHEN contains(upper(description), 'MKTPLACE') OR contains(upper(description), 'HOMEGOODS') THEN 'shopping'
        WHEN contains(upper(description), 'POWER') OR contains(upper(description), 'INTERNET')
          OR contains(upper(description), 'WATER') THEN 'utilities'
        ELSE 'other' END AS category
    FROM bank
),
bank_legs AS (
    SELECT *, CASE WHEN amount < 0 THEN 'debit' ELSE 'credit' END AS side,
           row_number() OVER (PARTITION BY portfolio_id, date, abs(amount), amount < 0
                              ORDER BY account_id, description NULLS FIRST, n) AS k
    FROM bank_cat WHERE amount <> 0
),
bank_pairs AS (
    SELECT d.account_id AS da, d.date, d.description AS dd, d.amount AS dam, d.n AS dn,
           c.account_id AS ca, c.description AS cd, c.amount AS cam, c.n AS cn
    FROM bank_legs d JOIN bank_legs c
      ON d.side = 'debit' AND c.side = 'credit' AND d.portfolio_id = c.portfolio_id AND d.date = c.date
     AND abs(d.amount) = abs(c.amount) AND d.k = c.k AND d.account_id <> c.account_id
),
bank_paired AS (
    SELECT da AS account_id, date, dd AS description, dam AS amount, dn AS n FROM bank_pairs
    UNION ALL
    SELECT ca, date, cd, cam, cn FROM bank_pairs
),
bank_cls AS (
    SELECT b.*, b.category = 'income' AS is_income,
           (p.account_id IS NOT NULL
            OR coalesce(contains(upper(b.description), 'TRANSFER') OR contains(upper(b.description), 'PAYMENT THANK YOU')
                        OR contains(upper(b.description), 'CARD SERVICES PAYMENT'), FALSE)) AS is_transfer
    FROM bank_cat b LEFT JOIN bank_paired p
      ON p.account_id = b.account_id AND p.date = b.date AND p.description IS NOT DISTINCT FROM b.description
     AND p.amount = b.amount AND p.n = b.n
),
bank_spend AS (
    SELECT b.*, CASE WHEN cl.close <> 0 THEN abs(b.amount) / cl.close END AS btc_equivalent
    FROM bank_cls b LEFT JOIN closes cl USING (date)
    WHERE b.amount < 0 AND NOT b.is_transfer AND b.category NOT IN ('transfer', 'income')
)
