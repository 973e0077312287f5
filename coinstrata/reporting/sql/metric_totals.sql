-- uses: labelled_facts
SELECT year, quarter, market_cap_category,
    sum(current_price) AS current_price,
    sum(market_cap)::BIGINT AS market_cap,
    sum(total_volume)::BIGINT AS total_volume,
    sum(high_24h) AS high_24h,
    sum(low_24h) AS low_24h,
    sum(price_change_24h) AS price_change_24h,
    sum(price_change_percentage_24h) AS price_change_percentage_24h,
    sum(price_change_pct_7d) AS price_change_pct_7d,
    sum(price_change_pct_30d) AS price_change_pct_30d,
    sum(price_vs_ath_pct) AS price_vs_ath_pct,
    sum(volume_to_market_cap_ratio) AS volume_to_market_cap_ratio,
    sum(market_dominance_pct) AS market_dominance_pct
FROM labelled_facts
GROUP BY year, quarter, market_cap_category
