-- uses: silver
WITH starts AS (
    SELECT id AS coin_id, symbol, name, market_cap_category, ingestion_date AS valid_from
    FROM silver
    WINDOW history AS (PARTITION BY id ORDER BY ingestion_date)
    QUALIFY symbol IS DISTINCT FROM lag(symbol) OVER history
        OR name IS DISTINCT FROM lag(name) OVER history
        OR market_cap_category IS DISTINCT FROM lag(market_cap_category) OVER history
)
SELECT coin_id, (row_number() OVER versions)::INT AS version_number, symbol, name,
    market_cap_category, valid_from, lead(valid_from) OVER versions AS valid_to,
    lead(valid_from) OVER versions IS NULL AS is_current
FROM starts
WINDOW versions AS (PARTITION BY coin_id ORDER BY valid_from)
