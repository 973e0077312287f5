-- uses: all_snapshots=snapshots
-- The 100 largest coins of each date.
SELECT *
FROM all_snapshots
QUALIFY row_number() OVER (PARTITION BY ingestion_date ORDER BY market_cap DESC NULLS LAST, id) <= 100
