-- uses: labelled_facts
SELECT
    sum(market_cap)::BIGINT AS total_market_cap,
    sum(total_volume)::BIGINT AS total_volume_24h,
    avg(price_vs_ath_pct) AS avg_price_vs_ath,
    (SELECT name FROM labelled_facts GROUP BY name
        ORDER BY sum(market_cap) DESC NULLS LAST, name NULLS FIRST LIMIT 1) AS top_coin,
    avg(price_change_pct_7d) AS avg_price_change_7d,
    100 * sum(market_cap) FILTER (market_cap_category = 'Large Cap') / nullif(sum(market_cap), 0)
        AS large_cap_dominance
FROM labelled_facts
