-- uses: snapshots
SELECT *
FROM (
    SELECT id, ingestion_date,
        unnest([
            CASE WHEN coalesce(current_price, 0) <= 0 THEN 'no_price' END,
            CASE WHEN coalesce(market_cap, 0) <= 0 THEN 'no_market_cap' END,
            CASE WHEN low_24h > high_24h THEN 'inverted_range' END,
            CASE WHEN ath > 0 AND current_price > ath THEN 'above_ath' END,
            CASE WHEN max_supply > 0 AND circulating_supply > max_supply
                THEN 'supply_above_max' END,
            CASE WHEN last_updated IS NULL THEN 'bad_timestamp' END]) AS rule_name,
        ingestion_ts
    FROM snapshots)
WHERE rule_name IS NOT NULL
