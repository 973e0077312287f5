-- uses: labelled_facts
SELECT ingestion_date,
    (sum(market_cap) FILTER (market_cap_category = 'Large Cap'))::BIGINT AS large_cap_market_cap,
    sum(market_cap)::BIGINT AS total_market_cap,
    large_cap_market_cap / nullif(total_market_cap, 0) * 100 AS large_cap_dominance
FROM labelled_facts
GROUP BY ingestion_date
