WITH {spot}
SELECT pair, price, fetched_at FROM spot
