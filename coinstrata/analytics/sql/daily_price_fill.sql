-- uses: prices
SELECT c.coin_id, calendar_date, price, ingestion_date AS price_date,
    ingestion_date < calendar_date AS is_filled
FROM (
    SELECT coin_id,
        unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY))::DATE
            AS calendar_date
    FROM prices
    GROUP BY coin_id) c
ASOF JOIN prices p ON p.coin_id = c.coin_id AND c.calendar_date >= p.ingestion_date
