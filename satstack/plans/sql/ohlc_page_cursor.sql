WITH {candles}
SELECT p.request_id, p.since,
       coalesce(TRY_CAST(json_extract_string(json(p.body), '$.result.last') AS BIGINT), 0) AS next_since,
       CAST(greatest(coalesce(len(g.l), 0) - 1, 0) AS INTEGER) AS complete,
       (coalesce(len(g.l), 0) = 0
        OR coalesce(coalesce(TRY_CAST(json_extract_string(json(p.body), '$.result.last') AS BIGINT), 0) <= p.since, FALSE)
        OR greatest(coalesce(len(g.l), 0) - 1, 0) < 2) AS done
FROM price_pages p JOIN candle_good g USING (request_id)
