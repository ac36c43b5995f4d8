WITH latest AS (
    SELECT x.entity, x.key, x.value FROM edit_log x
    JOIN (SELECT entity, key, max(edit_seq) AS s FROM edit_log WHERE field = 'is_active' GROUP BY entity, key) m
      ON x.entity = m.entity AND x.key = m.key AND x.edit_seq = m.s
),
flag AS (
    SELECT entity, key, CASE lower(trim(value)) WHEN 'true' THEN TRUE WHEN 'false' THEN FALSE END AS v FROM latest
)
SELECT 'account' AS entity, a.account_id AS key, a.portfolio_id, coalesce(f.v, a.is_active) AS is_active
FROM fin_accounts a LEFT JOIN flag f ON f.entity = 'account' AND f.key = a.account_id
UNION ALL
SELECT 'source', s.key, s.portfolio_id, coalesce(f.v, TRUE)
FROM (SELECT DISTINCT lower(source) AS key, portfolio_id FROM ledger_txns) s LEFT JOIN flag f ON f.entity = 'source' AND f.key = s.key
