WITH {candles}, {bank}
SELECT account_id, date, description, amount, n, category, category = 'income' AS is_income FROM bank_cat
