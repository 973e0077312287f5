-- uses: snapshots
-- Cleaned snapshots with the coin metrics. A double is rounded by its shortest decimal form.
SELECT
    * REPLACE (
        upper(symbol) AS symbol,
        coalesce(total_supply, 0) AS total_supply,
        coalesce(max_supply, 0) AS max_supply,
        coalesce(price_change_percentage_7d_in_currency, 0)
            AS price_change_percentage_7d_in_currency,
        coalesce(price_change_percentage_30d_in_currency, 0)
            AS price_change_percentage_30d_in_currency),
    round((current_price / nullif(ath, 0) * 100)::VARCHAR::DECIMAL(38, 22), 2)::DOUBLE
        AS price_vs_ath_pct,
    round((total_volume / nullif(market_cap, 0))::VARCHAR::DECIMAL(38, 22), 4)::DOUBLE
        AS volume_to_market_cap_ratio,
    round((market_cap / nullif(sum(market_cap) OVER (PARTITION BY ingestion_date), 0) * 100)
        ::VARCHAR::DECIMAL(38, 22), 4)::DOUBLE AS market_dominance_pct,
    CASE
        WHEN market_cap >= 10000000000 THEN 'Large Cap'
        WHEN market_cap >= 1000000000 THEN 'Mid Cap'
        WHEN market_cap >= 100000000 THEN 'Small Cap'
        ELSE 'Micro Cap'
    END AS market_cap_category
FROM snapshots
