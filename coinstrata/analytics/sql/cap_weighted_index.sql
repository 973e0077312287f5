-- uses: prices, loaded_dates
WITH links AS (
    SELECT d.ingestion_date, count(*) AS members,
        sum((p.price - e.price) / e.price * e.market_cap) / sum(e.market_cap) AS mean_return
    FROM loaded_dates d
    JOIN prices p ON p.ingestion_date = d.ingestion_date
    JOIN prices e ON e.ingestion_date = d.previous_date AND e.coin_id = p.coin_id
    WHERE e.market_cap > 0
    GROUP BY d.ingestion_date
)
SELECT ingestion_date, coalesce(members, 0) AS constituents,
    coalesce(mean_return, 0) AS index_return,
    100 * product(1 + coalesce(mean_return, 0)) OVER (ORDER BY ingestion_date) AS index_level
FROM loaded_dates LEFT JOIN links USING (ingestion_date)
