-- uses: quotes
-- The row that counts for each coin and date.
SELECT *
FROM quotes
QUALIFY row_number() OVER (
    PARTITION BY id, ingestion_date ORDER BY last_updated DESC NULLS LAST, ingestion_ts DESC) = 1
