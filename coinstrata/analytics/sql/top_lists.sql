-- uses: snapshots
-- The 100 largest coins of each date.
SELECT ingestion_date,
    (row_number() OVER (PARTITION BY ingestion_date ORDER BY market_cap DESC NULLS LAST, id))::INT
        AS list_position,
    id AS coin_id, name, market_cap
FROM snapshots
QUALIFY list_position <= 100
