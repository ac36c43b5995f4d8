WITH b AS (
    SELECT a.portfolio_id, t.account_id, a.account_type, t.posted_date AS date,
           regexp_replace(regexp_replace(t.description, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') AS description,
           CASE WHEN a.account_type = 'credit_card' THEN -t.amount ELSE t.amount END AS amount
    FROM bank_txns t JOIN fin_accounts a USING (account_id)
)
SELECT *, CAST(row_number() OVER (PARTITION BY account_id, date, description, amount) AS INTEGER) AS n FROM b
