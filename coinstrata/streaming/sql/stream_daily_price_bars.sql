-- uses: quotes
SELECT id AS coin_id, timezone('UTC', last_updated)::DATE AS quote_date,
    first(price ORDER BY last_updated) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY last_updated) AS close_price, count(*) AS quotes
FROM (
    SELECT id, last_updated, arg_max(current_price, ingestion_ts) AS price
    FROM quotes
    WHERE last_updated IS NOT NULL AND current_price > 0
    GROUP BY ALL)
GROUP BY ALL
