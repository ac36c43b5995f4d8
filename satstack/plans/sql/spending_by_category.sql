WITH {candles}, {bank},
agg AS (
    SELECT portfolio_id, category, strftime(date, '%Y-%m') AS month,
           sum(CAST(abs(amount) AS DECIMAL(20,2))) AS tot, count(*) AS transaction_count,
           sum(CAST(btc_equivalent AS DECIMAL(38,18))) AS btc
    FROM bank_spend GROUP BY ALL
)
SELECT portfolio_id, category, month, CAST(tot AS DOUBLE) AS total_spent, transaction_count,
       CAST(tot AS DOUBLE) / transaction_count AS avg_transaction_size,
       CAST(tot AS DOUBLE) / CAST(sum(tot) OVER (PARTITION BY portfolio_id, month) AS DOUBLE) * 100 AS pct_of_total_spending,
       coalesce(CAST(btc AS DOUBLE), 0.0) AS btc_equivalent_spent, category || '-' || month AS category_month_id
FROM agg
