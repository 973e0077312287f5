-- uses: silver
-- The latest attributes of every coin.
SELECT id AS coin_id, symbol, name, market_cap_rank AS current_rank, market_cap_category, ath,
    circulating_supply, max_supply, total_supply
FROM silver
WHERE id IS NOT NULL
QUALIFY ingestion_date = max(ingestion_date) OVER (PARTITION BY id)
