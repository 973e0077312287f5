-- uses: daily_returns
SELECT p.coin_id, p.ingestion_date,
    avg(e.price) FILTER (e.ingestion_date > p.ingestion_date - 7) AS avg_price_7d,
    avg(e.price) AS avg_price_30d,
    count(e.daily_return) AS returns_30d,
    stddev_samp(e.daily_return) AS volatility_30d
FROM prices p
JOIN (SELECT * FROM prices LEFT JOIN daily_returns USING (coin_id, ingestion_date)) e
    ON e.coin_id = p.coin_id AND e.ingestion_date BETWEEN p.ingestion_date - 29 AND p.ingestion_date
GROUP BY p.coin_id, p.ingestion_date
