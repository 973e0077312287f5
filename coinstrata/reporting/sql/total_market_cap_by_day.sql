-- uses: labelled_facts
SELECT ingestion_date, market_cap_category, total_market_cap, total_market_cap_as_was
FROM (
    SELECT ingestion_date, market_cap_category, sum(market_cap)::BIGINT AS total_market_cap
    FROM labelled_facts GROUP BY ALL)
FULL JOIN (
    SELECT ingestion_date, market_cap_category, sum(market_cap)::BIGINT AS total_market_cap_as_was
    FROM silver GROUP BY ALL) USING (ingestion_date, market_cap_category)
