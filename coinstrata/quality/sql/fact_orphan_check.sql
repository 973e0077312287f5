-- uses: snapshots
SELECT ingestion_date, count(*) AS facts, count(*) FILTER (is_orphan) AS orphan_facts,
    (sum(market_cap) FILTER (is_orphan))::BIGINT AS orphan_market_cap,
    first(id ORDER BY market_cap DESC NULLS LAST, id) FILTER (is_orphan) AS largest_orphan
FROM (SELECT *, id NOT IN (SELECT coin_id FROM stored_coins) AS is_orphan FROM snapshots)
GROUP BY ingestion_date
