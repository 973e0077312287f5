-- uses: snapshots, loaded_dates
WITH valued AS (
    SELECT id, ingestion_date, market_cap AS cap,
        CASE WHEN current_price > 0 THEN current_price END AS price
    FROM snapshots
    WHERE market_cap > 0
), earlier AS (
    SELECT v.* REPLACE (d.ingestion_date AS ingestion_date)
    FROM valued v JOIN loaded_dates d ON d.previous_date = v.ingestion_date
)
SELECT ingestion_date,
    coalesce(sum(v.cap), 0)::DOUBLE AS total_market_cap,
    (coalesce(sum(v.cap), 0) - coalesce(sum(e.cap), 0))::DOUBLE AS change,
    coalesce(sum(round_even(e.cap * ((v.price - e.price) / e.price), 0)), 0) AS price_effect,
    coalesce(sum(v.cap - e.cap), 0) - price_effect AS supply_effect,
    coalesce(sum(v.cap) FILTER (e.cap IS NULL), 0)::DOUBLE AS entries,
    coalesce(-sum(e.cap) FILTER (v.cap IS NULL), 0)::DOUBLE AS exits
FROM valued v
FULL JOIN earlier e USING (id, ingestion_date)
RIGHT JOIN loaded_dates USING (ingestion_date)
GROUP BY ingestion_date
