-- uses: labelled_facts
SELECT ingestion_date, market_cap_category, name AS top_coin,
    sum(market_cap)::BIGINT AS total_market_cap
FROM labelled_facts
GROUP BY ingestion_date, market_cap_category, name
QUALIFY row_number() OVER (
    PARTITION BY ingestion_date, market_cap_category
    ORDER BY sum(market_cap) DESC NULLS LAST, name NULLS FIRST) = 1
