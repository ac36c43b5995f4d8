-- Every export row in ledger form with the first reason it is refused (null if accepted).
ex_src AS (
    SELECT *, lower(trim(raw_type)) AS t, trim(tx_time) AS tt,
           CASE WHEN source = 'Exodus' THEN regexp_replace(trim(amount_btc), 'BTC$', '') ELSE amount_btc END AS btc_text
    FROM export_rows
),
ex_num AS (
    SELECT *,
        CASE source
            WHEN 'Strike' THEN CASE t WHEN 'purchase' THEN 'Buy' WHEN 'sell' THEN 'Sell' WHEN 'withdrawal' THEN 'Send' WHEN 'deposit' THEN 'Receive' END
            WHEN 'Coinbase' THEN CASE t WHEN 'buy' THEN 'Buy' WHEN 'sell' THEN 'Sell' WHEN 'send' THEN 'Send' WHEN 'receive' THEN 'Receive' END
            WHEN 'CashApp' THEN CASE t WHEN 'bitcoin buy' THEN 'Buy' WHEN 'bitcoin sale' THEN 'Sell' WHEN 'bitcoin withdrawal' THEN 'Send' WHEN 'bitcoin deposit' THEN 'Receive' END
            WHEN 'Sparrow' THEN CASE t WHEN 'sent' THEN 'Send' WHEN 'received' THEN 'Receive' END
            WHEN 'Exodus' THEN CASE t WHEN 'buy' THEN 'Buy' WHEN 'sell' THEN 'Sell' WHEN 'withdrawal' THEN 'Send' WHEN 'deposit' THEN 'Receive' END
            WHEN 'Gemini' THEN CASE t WHEN 'buy' THEN 'Buy' WHEN 'reward' THEN 'Buy' WHEN 'sell' THEN 'Sell' WHEN 'debit' THEN 'Send' WHEN 'credit' THEN 'Receive' END
            WHEN 'IBIT' THEN CASE t WHEN 'buy' THEN 'Buy' WHEN 'sell' THEN 'Sell' END
        END AS type,
        CASE WHEN tt <> '' THEN CASE source
            WHEN 'Strike' THEN try_strptime(tt, '%b %d %Y %H:%M:%S')
            WHEN 'Coinbase' THEN try_strptime(tt, '%Y-%m-%dT%H:%M:%SZ')
            WHEN 'CashApp' THEN try_strptime(tt, '%Y-%m-%d %H:%M:%S UTC')
            WHEN 'Sparrow' THEN try_strptime(tt, '%Y-%m-%d %H:%M')
            WHEN 'Exodus' THEN try_strptime(tt, '%Y-%m-%dT%H:%M:%S.%gZ')
            WHEN 'Gemini' THEN try_strptime(tt, '%Y-%m-%dT%H:%M:%S')
            WHEN 'IBIT' THEN try_strptime(tt, '%m/%d/%Y')
        END END AS ts,
        abs(TRY_CAST(trim(btc_text) AS DOUBLE)) AS btc,
        CASE WHEN source IN ('Strike', 'CashApp', 'IBIT') THEN TRY_CAST(trim(regexp_replace(amount_usd, '[$,]', '', 'g')) AS DOUBLE)
             WHEN source = 'Coinbase' THEN abs(TRY_CAST(trim(amount_usd) AS DOUBLE)) ELSE TRY_CAST(trim(amount_usd) AS DOUBLE) END AS usd,
        CASE WHEN source IN ('Strike', 'CashApp', 'IBIT') THEN TRY_CAST(trim(regexp_replace(rate, '[$,]', '', 'g')) AS DOUBLE)
             WHEN source = 'Coinbase' THEN abs(TRY_CAST(trim(rate) AS DOUBLE)) ELSE TRY_CAST(trim(rate) AS DOUBLE) END AS rt,
        CASE WHEN fee_currency = 'USD' THEN
            CASE WHEN source IN ('Strike', 'CashApp', 'IBIT') THEN TRY_CAST(trim(regexp_replace(fee, '[$,]', '', 'g')) AS DOUBLE)
                 WHEN source = 'Coinbase' THEN abs(TRY_CAST(trim(fee) AS DOUBLE)) ELSE TRY_CAST(trim(fee) AS DOUBLE) END END AS fu
    FROM ex_src
),
exports AS (
    SELECT upload_id, row_no, portfolio_id, file_name, ref_id AS id, ts AS "timestamp", source, type,
           CASE WHEN isfinite(btc) THEN btc END AS amount_btc,
           CASE WHEN isfinite(usd) THEN usd END AS amount_usd,
           CASE WHEN isfinite(rt) THEN rt END AS exchange_rate,
           CAST(NULL AS DOUBLE) AS fee_btc,
           CASE WHEN isfinite(fu) THEN fu END AS fee_usd, notes,
           CASE WHEN source NOT IN ('Strike', 'Coinbase', 'CashApp', 'Sparrow', 'Exodus', 'Gemini', 'IBIT') THEN 'unknown_source'
                WHEN type IS NULL THEN 'unknown_type' WHEN ts IS NULL THEN 'bad_time'
                WHEN btc IS NULL OR NOT isfinite(btc) THEN 'bad_amount' END AS reason
    FROM ex_num
)
