-- uses: labelled_facts
SELECT year, week_of_year, is_weekend, sum(total_volume)::BIGINT AS total_volume_24h,
    count(DISTINCT ingestion_date) AS loaded_days
FROM labelled_facts
GROUP BY ALL
