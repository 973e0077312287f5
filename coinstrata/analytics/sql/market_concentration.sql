-- uses: snapshots
WITH shares AS (
    SELECT ingestion_date, count(*) OVER listing AS n, sum(market_cap) OVER listing AS total,
        market_cap / sum(market_cap) OVER listing AS share,
        row_number() OVER (listing ORDER BY market_cap, id) AS place,
        sum(market_cap) OVER (listing ORDER BY market_cap DESC, id DESC) AS held_from_top
    FROM snapshots
    WHERE market_cap > 0
    WINDOW listing AS (PARTITION BY ingestion_date)
)
SELECT ingestion_date, n AS coins, sum(share) FILTER (place > n - 10) AS top10_share,
    sum(share * share) AS hhi, 2 * sum(share * place) / n - (n + 1) / n AS gini,
    1 + count(*) FILTER (10 * held_from_top < 9 * total) AS coins_for_90_pct
FROM shares
GROUP BY ingestion_date, n
