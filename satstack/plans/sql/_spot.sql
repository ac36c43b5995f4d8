-- Spot price: c[0] of the latest good ticker page per pair.
spot_all AS (
    SELECT pair, fetched_at, request_id,
           TRY_CAST(json_extract_string(json(body), '$.result.' || pair || '.c[0]') AS DOUBLE) AS price
    FROM price_pages
    WHERE endpoint = 'Ticker' AND status_code = 200 AND json_valid(body)
),
spot AS (
    SELECT pair, price, fetched_at FROM spot_all WHERE price IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pair ORDER BY fetched_at DESC, request_id DESC) = 1
),
p AS (SELECT price AS p FROM spot WHERE pair = 'XXBTZUSD')
