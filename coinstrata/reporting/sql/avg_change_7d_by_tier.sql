-- uses: dim_coin
SELECT year(ingestion_date)::INT AS year, month(ingestion_date)::INT AS month, market_cap_category,
    avg(coalesce(price_change_percentage_7d_in_currency, 0)) AS avg_price_change_7d,
    avg(price_change_percentage_7d_in_currency) AS avg_reported_change_7d,
    count(*) - count(price_change_percentage_7d_in_currency) AS filled_facts
FROM snapshots JOIN dim_coin ON coin_id = id
GROUP BY ALL
