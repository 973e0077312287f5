-- uses: loaded_dates
WITH visits AS (
    SELECT id, ingestion_date,
        (lag(ingestion_date) OVER (PARTITION BY id ORDER BY ingestion_date) = previous_date)
            IS NOT TRUE AS starts_spell
    FROM (SELECT DISTINCT id, ingestion_date FROM bronze_prices)
    JOIN loaded_dates USING (ingestion_date)
)
SELECT id AS coin_id, min(ingestion_date) AS first_date, max(ingestion_date) AS last_date,
    count(*) AS listed_days,
    max(ingestion_date) = (SELECT max(ingestion_date) FROM loaded_dates) AS is_open
FROM (
    SELECT *, sum(starts_spell::INT) OVER (PARTITION BY id ORDER BY ingestion_date) AS spell
    FROM visits)
GROUP BY id, spell
