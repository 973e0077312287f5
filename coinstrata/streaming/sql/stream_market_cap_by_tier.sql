-- uses: snapshots
SELECT ingestion_date, market_cap_category, count(*) AS coins,
    sum(market_cap)::BIGINT AS total_market_cap
FROM snapshots LEFT JOIN stored_coins ON coin_id = id
GROUP BY ALL
