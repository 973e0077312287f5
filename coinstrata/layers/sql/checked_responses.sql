-- uses: response_objects
-- Every response with its verdict.
WITH fields AS (
    SELECT *,
        ['id', 'symbol', 'name', 'market_cap', 'market_cap_rank', 'total_volume', 'last_updated']
            AS other_fields,
        ['current_price', 'high_24h', 'low_24h', 'price_change_24h', 'price_change_percentage_24h',
         'price_change_percentage_7d_in_currency', 'price_change_percentage_30d_in_currency',
         'circulating_supply', 'total_supply', 'max_supply', 'ath'] AS double_fields,
        flatten(list_transform(objects, lambda coin: json_keys(coin))) AS seen_keys
    FROM response_objects
), faults AS (
    SELECT *,
        list_min(list_filter(other_fields || double_fields,
            lambda field: NOT list_contains(seen_keys, field))) AS missing,
        list_min(list_filter(double_fields, lambda field: len(list_filter(objects,
            lambda coin: NOT regexp_full_match(
                json_extract_string(coin, field), ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        )) > 0)) AS unreadable
    FROM fields
)
SELECT response_id, ingestion_ts, ingestion_date, objects, len(objects)::INT AS record_count,
    CASE
        WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
        WHEN objects IS NULL THEN 'malformed'
        WHEN len(objects) = 0 THEN 'empty'
        WHEN missing IS NOT NULL THEN 'missing_field'
        WHEN unreadable IS NOT NULL THEN 'bad_number'
        ELSE 'ok'
    END AS verdict,
    CASE WHEN len(objects) > 0 THEN coalesce(missing, unreadable) END AS bad_field
FROM faults
