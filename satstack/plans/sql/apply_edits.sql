WITH e AS (
    SELECT key, field, arg_max(value, edit_seq) AS value, max(edit_seq) AS s
    FROM edit_log WHERE entity = 'transaction' AND field IN ('flagged', 'review_notes') GROUP BY key, field
),
w AS (
    SELECT key,
           max(CASE WHEN field = 'flagged' THEN value END) AS flagged_v,
           max(CASE WHEN field = 'review_notes' THEN value END) AS review_notes
    FROM (SELECT e.key, e.field, x.value FROM e JOIN edit_log x ON x.entity = 'transaction' AND x.key = e.key AND x.field = e.field AND x.edit_seq = e.s)
    GROUP BY key
)
SELECT l.portfolio_id, l.id, l."timestamp", l.source, l.type, l.amount_btc, l.amount_usd, l.exchange_rate, l.fee_btc, l.fee_usd, l.notes,
       coalesce(lower(trim(w.flagged_v)) = 'true', FALSE) AS flagged, w.review_notes
FROM ledger_txns l LEFT JOIN w ON w.key = l.id
