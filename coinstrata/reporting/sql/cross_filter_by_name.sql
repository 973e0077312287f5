-- uses: labelled_facts
SELECT name AS selected_name, market_cap_category, sum(market_cap)::BIGINT AS slice_market_cap,
    (sum(sum(market_cap)) OVER (PARTITION BY name))::BIGINT AS card_market_cap
FROM labelled_facts
WHERE market_cap IS NOT NULL
GROUP BY name, market_cap_category
