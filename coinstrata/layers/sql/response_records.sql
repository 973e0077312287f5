-- uses: checked_responses
-- One typed row per object of every good response.
SELECT
    response_id,
    coin ->> 'id' AS id,
    coin ->> 'symbol' AS symbol,
    coin ->> 'name' AS name,
    (coin ->> 'current_price')::DOUBLE AS current_price,
    try_cast(round_even(try_cast(coin ->> 'market_cap' AS DOUBLE), 0) AS BIGINT) AS market_cap,
    try_cast(round_even(try_cast(coin ->> 'market_cap_rank' AS DOUBLE), 0) AS INT)
        AS market_cap_rank,
    try_cast(round_even(try_cast(coin ->> 'total_volume' AS DOUBLE), 0) AS BIGINT) AS total_volume,
    (coin ->> 'high_24h')::DOUBLE AS high_24h,
    (coin ->> 'low_24h')::DOUBLE AS low_24h,
    (coin ->> 'price_change_24h')::DOUBLE AS price_change_24h,
    (coin ->> 'price_change_percentage_24h')::DOUBLE AS price_change_percentage_24h,
    (coin ->> 'price_change_percentage_7d_in_currency')::DOUBLE
        AS price_change_percentage_7d_in_currency,
    (coin ->> 'price_change_percentage_30d_in_currency')::DOUBLE
        AS price_change_percentage_30d_in_currency,
    (coin ->> 'circulating_supply')::DOUBLE AS circulating_supply,
    (coin ->> 'total_supply')::DOUBLE AS total_supply,
    (coin ->> 'max_supply')::DOUBLE AS max_supply,
    (coin ->> 'ath')::DOUBLE AS ath,
    coin ->> 'last_updated' AS last_updated,
    ingestion_ts,
    ingestion_date,
    'markets_api' AS source
FROM (SELECT *, unnest(objects) AS coin FROM checked_responses WHERE verdict = 'ok')
