-- uses: silver
SELECT ingestion_date, market_cap_category,
    CASE WHEN price_change_percentage_24h > 0 THEN 'gainer' ELSE 'loser' END AS direction,
    (row_number() OVER (
        PARTITION BY ingestion_date, market_cap_category, sign(price_change_percentage_24h)
        ORDER BY abs(price_change_percentage_24h) DESC, id))::INT AS list_position,
    id AS coin_id, price_change_percentage_24h
FROM silver
WHERE price_change_percentage_24h <> 0
QUALIFY list_position <= 10
