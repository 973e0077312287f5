-- uses: dim_date
SELECT * FROM dim_date ORDER BY ingestion_date
