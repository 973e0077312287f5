-- uses: snapshots
-- The snapshots on which the delisting risk is tested, and what became of their coins.
SELECT s.id AS coin_id, s.ingestion_date,
    count(*) FILTER (o.ingestion_date - s.ingestion_date BETWEEN 8 AND 14) = 0 AS dropped_out
FROM snapshots s JOIN snapshots o ON o.id = s.id
WHERE (SELECT max(ingestion_date) FROM bronze_prices) - s.ingestion_date BETWEEN 14 AND 27
GROUP BY s.id, s.ingestion_date
HAVING count(*) FILTER (o.ingestion_date < s.ingestion_date) >= 7
