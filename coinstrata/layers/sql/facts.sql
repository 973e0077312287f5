-- uses: silver
-- One fact per snapshot.
SELECT id AS coin_id, strftime(ingestion_date, '%Y%m%d')::INT AS date_id, ingestion_date,
    current_price, market_cap, total_volume, high_24h, low_24h, price_change_24h,
    price_change_percentage_24h,
    price_change_percentage_7d_in_currency AS price_change_pct_7d,
    price_change_percentage_30d_in_currency AS price_change_pct_30d,
    price_vs_ath_pct, volume_to_market_cap_ratio, market_dominance_pct
FROM silver
WHERE id IS NOT NULL
