-- uses: silver
SELECT from_tier, to_tier, count(*) AS transitions, count(DISTINCT id) AS coins,
    count(*) / sum(count(*)) OVER (PARTITION BY from_tier) AS probability
FROM (
    SELECT id, market_cap_category AS to_tier,
        lag(market_cap_category) OVER (PARTITION BY id ORDER BY ingestion_date) AS from_tier
    FROM silver)
WHERE from_tier IS NOT NULL
GROUP BY from_tier, to_tier
