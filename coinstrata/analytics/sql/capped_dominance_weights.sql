-- uses: snapshots
-- The factor is that of the largest coin to stay under the ceiling once all larger ones are capped.
WITH weights AS (
    SELECT ingestion_date, id AS coin_id, 5 / count(*) OVER listing AS ceiling,
        market_cap / sum(market_cap) OVER listing AS raw_weight,
        row_number() OVER (listing ORDER BY market_cap DESC, id DESC) - 1 AS larger_coins,
        sum(market_cap) OVER (listing ORDER BY market_cap, id) / sum(market_cap) OVER listing
            AS weight_from_here
    FROM snapshots
    WHERE market_cap > 0
    WINDOW listing AS (PARTITION BY ingestion_date)
), factors AS (
    SELECT ingestion_date, arg_min(factor, larger_coins) AS factor
    FROM (SELECT *, (1 - larger_coins * ceiling) / weight_from_here AS factor FROM weights)
    WHERE factor * raw_weight <= ceiling
    GROUP BY ingestion_date
)
SELECT ingestion_date, coin_id, raw_weight, least(ceiling, factor * raw_weight) AS capped_weight
FROM weights JOIN factors USING (ingestion_date)
