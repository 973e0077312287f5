-- uses: dim_coin
SELECT *
FROM dim_coin
JOIN (SELECT id AS coin_id, max(ingestion_date) AS as_of_date FROM bronze_prices GROUP BY id)
    USING (coin_id)
