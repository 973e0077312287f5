-- uses: snapshots, loaded_dates
WITH ranked AS (
    SELECT ingestion_date, id AS coin_id,
        CASE WHEN market_cap > 0
            THEN rank() OVER (PARTITION BY ingestion_date ORDER BY market_cap DESC NULLS LAST)
        END AS cap_rank,
        market_cap_rank AS source_rank
    FROM snapshots
)
SELECT r.*, e.cap_rank - r.cap_rank AS places_gained
FROM ranked r
JOIN loaded_dates d USING (ingestion_date)
LEFT JOIN ranked e ON e.coin_id = r.coin_id AND e.ingestion_date = d.previous_date
