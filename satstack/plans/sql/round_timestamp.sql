SELECT portfolio_id, id, "timestamp",
       make_timestamp(((epoch_us("timestamp") + 450000000) // 900000000) * 900000000) AS rounded_timestamp,
       CAST(make_timestamp(((epoch_us("timestamp") + 450000000) // 900000000) * 900000000) AS DATE) AS rounded_date
FROM ledger_txns
