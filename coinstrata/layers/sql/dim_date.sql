-- uses: bronze
-- The calendar attributes of every loaded date.
SELECT DISTINCT
    ingestion_date,
    strftime(ingestion_date, '%Y%m%d')::INT AS date_id,
    year(ingestion_date)::INT AS year,
    quarter(ingestion_date)::INT AS quarter,
    month(ingestion_date)::INT AS month,
    monthname(ingestion_date) AS month_name,
    weekofyear(ingestion_date)::INT AS week_of_year,
    (dayofweek(ingestion_date) + 1)::INT AS day_of_week,
    dayname(ingestion_date) AS day_name,
    isodow(ingestion_date) > 5 AS is_weekend
FROM bronze
