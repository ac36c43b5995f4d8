WITH s AS (
    SELECT portfolio_id, max(epoch_ms(try_strptime(trim(tx_time), '%Y-%m-%dT%H:%M:%S'))) AS ms
    FROM export_rows WHERE source = 'Gemini' GROUP BY portfolio_id
)
SELECT a.portfolio_id, CAST(coalesce(s.ms, 0) AS BIGINT) AS static_ms, CAST(0 AS BIGINT) AS stored_ms,
       CAST(coalesce(s.ms, 0) AS BIGINT) AS watermark_ms
FROM (SELECT DISTINCT portfolio_id FROM transfer_pages) a LEFT JOIN s USING (portfolio_id)
