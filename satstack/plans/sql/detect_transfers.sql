WITH {candles}, {bank}
SELECT account_id, date, description, amount, n, is_transfer FROM bank_cls
