WITH w AS (
    SELECT x.key, x.field, x.value FROM edit_log x
    JOIN (SELECT key, field, max(edit_seq) AS s FROM edit_log WHERE entity = 'transaction' GROUP BY key, field) m
      ON x.key = m.key AND x.field = m.field AND x.edit_seq = m.s
    WHERE x.entity = 'transaction'
),
f AS (
    SELECT key, max(CASE WHEN field = 'flagged' THEN value END) AS flagged_v,
           max(CASE WHEN field = 'review_notes' THEN value END) AS review_notes
    FROM w GROUP BY key
)
SELECT l.portfolio_id, l.id, l."timestamp", l.source, l.type, l.amount_btc, l.amount_usd, f.review_notes
FROM ledger_txns l JOIN f ON f.key = l.id
WHERE coalesce(lower(trim(f.flagged_v)) = 'true', FALSE)
