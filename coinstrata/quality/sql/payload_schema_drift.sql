-- uses: response_objects
SELECT field_name,
    CASE kind
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'number'
        WHEN 'UBIGINT' THEN 'number'
        WHEN 'DOUBLE' THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS occurrences, min(ingestion_date) AS first_date, max(ingestion_date) AS last_date,
    field_name IN (
        'id', 'symbol', 'name', 'current_price', 'market_cap', 'market_cap_rank', 'total_volume',
        'high_24h', 'low_24h', 'price_change_24h', 'price_change_percentage_24h',
        'price_change_percentage_7d_in_currency', 'price_change_percentage_30d_in_currency',
        'circulating_supply', 'total_supply', 'max_supply', 'ath', 'last_updated') AS is_kept
FROM (
    SELECT ingestion_date, unnest(json_keys(coin)) AS field_name,
        unnest(json_type(coin, '$.*')) AS kind
    FROM (SELECT ingestion_date, unnest(objects) AS coin FROM response_objects))
GROUP BY ALL
