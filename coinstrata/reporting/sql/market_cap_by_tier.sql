-- uses: labelled_facts
SELECT market_cap_category, sum(market_cap)::BIGINT AS total_market_cap,
    100 * sum(market_cap) / nullif(sum(sum(market_cap)) OVER (), 0) AS share_pct
FROM labelled_facts
WHERE market_cap IS NOT NULL
GROUP BY market_cap_category
ORDER BY total_market_cap DESC, market_cap_category
