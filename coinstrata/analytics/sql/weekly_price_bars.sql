-- uses: prices
SELECT coin_id, date_trunc('week', ingestion_date)::DATE AS week_start,
    first(price ORDER BY ingestion_date) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY ingestion_date) AS close_price,
    count(*) AS priced_days, sum(total_volume)::BIGINT AS week_volume
FROM prices
GROUP BY ALL
