-- uses: bronze=stored_and_delivered_rows, quotes
WITH kept AS (
    SELECT * FROM quotes
    QUALIFY row_number() OVER (
        PARTITION BY is_delivered, id, ingestion_date
        ORDER BY last_updated DESC NULLS LAST, ingestion_ts DESC) = 1
)
SELECT l.id, l.ingestion_date,
    CASE WHEN s.id IS NULL THEN 'missing_coin' ELSE 'other_values' END AS finding,
    s.current_price AS stored_price, l.current_price AS late_price,
    s.market_cap AS stored_market_cap, l.market_cap AS late_market_cap
FROM kept l
LEFT JOIN kept s ON NOT s.is_delivered AND s.id = l.id AND s.ingestion_date = l.ingestion_date
WHERE l.is_delivered
    AND l.ingestion_date IN (SELECT ingestion_date FROM bronze_prices)
    AND (s.id IS NULL
        OR s.current_price IS DISTINCT FROM l.current_price
        OR s.market_cap IS DISTINCT FROM l.market_cap)
