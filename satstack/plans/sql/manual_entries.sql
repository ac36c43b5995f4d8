WITH clean AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(amount_btc) THEN amount_btc END AS amount_btc,
                      CASE WHEN NOT isnan(amount_usd) THEN amount_usd END AS amount_usd,
                      CASE WHEN NOT isnan(exchange_rate) THEN exchange_rate END AS exchange_rate),
           CASE lower(trim(type)) WHEN 'buy' THEN 'Buy' WHEN 'sell' THEN 'Sell' WHEN 'send' THEN 'Send' WHEN 'receive' THEN 'Receive' END AS std
    FROM manual_entries
),
failed AS (
    SELECT *, CASE domain
        WHEN 'bitcoin' THEN CASE
            WHEN std IS NULL THEN 'bad_type'
            WHEN source IS NULL OR source NOT IN (SELECT source FROM ledger_txns) THEN 'unknown_source'
            WHEN NOT coalesce(amount_btc > 0, FALSE) THEN 'bad_amount_btc'
            WHEN std IN ('Buy', 'Sell') AND NOT coalesce(amount_usd > 0, FALSE) THEN 'bad_amount_usd' END
        WHEN 'bank' THEN CASE
            WHEN NOT EXISTS (SELECT 1 FROM fin_accounts a WHERE a.account_id = clean.account_id AND a.portfolio_id = clean.portfolio_id
                             AND a.account_type IN ('checking', 'savings', 'credit_card', 'hysa')) THEN 'unknown_account'
            WHEN description IS NULL OR trim(description) = '' THEN 'no_description'
            WHEN amount_usd IS NULL THEN 'no_amount' END
        ELSE 'unknown_domain' END AS reason
    FROM clean
)
SELECT entry_id, portfolio_id, domain, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN coalesce("timestamp", entered_at) END AS "timestamp",
       CASE WHEN reason IS NULL AND domain = 'bitcoin' THEN std END AS type,
       CASE WHEN reason IS NULL AND domain = 'bitcoin' THEN coalesce(exchange_rate, amount_usd / amount_btc) END AS exchange_rate,
       CASE WHEN reason IS NULL AND domain = 'bank' THEN amount_usd > 0 END AS is_income,
       CASE WHEN reason IS NULL AND domain = 'bank' THEN FALSE END AS is_transfer
FROM failed
