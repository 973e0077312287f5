-- uses: labelled_facts
SELECT year, month, market_cap_category, cap::BIGINT AS total_market_cap,
    100 * sum(cap) FILTER (market_cap_category = 'Large Cap') OVER (PARTITION BY year, month)
        / nullif(cap, 0) AS large_cap_dominance
FROM (
    SELECT year, month, market_cap_category, sum(market_cap) AS cap
    FROM labelled_facts
    GROUP BY ALL)
