-- uses: bronze=bronze_with_backfill, facts, dim_coin
SELECT *
FROM dim_coin
JOIN (
    SELECT coin_id, max(ingestion_date) AS as_of_date, count(*) AS fact_days,
        count(*) FILTER (ingestion_date NOT IN (SELECT ingestion_date FROM bronze_prices))
            AS backfilled_days
    FROM facts
    GROUP BY coin_id) USING (coin_id)
