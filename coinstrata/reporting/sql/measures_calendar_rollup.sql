-- uses: labelled_facts
WITH periods AS (
    SELECT *,
        unnest(['all', 'year', 'quarter', 'month', 'day']) AS period_level,
        unnest(['all', year::VARCHAR, year || '-Q' || quarter, strftime(ingestion_date, '%Y-%m'),
            ingestion_date::VARCHAR]) AS period
    FROM labelled_facts
), weighed AS (
    SELECT *, sum(market_cap) OVER (PARTITION BY period_level, period, name) AS name_cap
    FROM periods
)
SELECT period_level, period, count(DISTINCT coin_id) AS coins,
    sum(market_cap)::BIGINT AS total_market_cap,
    sum(total_volume)::BIGINT AS total_volume_24h,
    avg(price_vs_ath_pct) AS avg_price_vs_ath,
    first(name ORDER BY name_cap DESC NULLS LAST, name NULLS FIRST) AS top_coin,
    avg(price_change_pct_7d) AS avg_price_change_7d,
    100 * sum(market_cap) FILTER (market_cap_category = 'Large Cap') / nullif(sum(market_cap), 0)
        AS large_cap_dominance
FROM weighed
GROUP BY period_level, period
