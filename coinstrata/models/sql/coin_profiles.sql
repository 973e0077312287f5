-- uses: snapshots
-- What the coin segments are learned from.
SELECT id AS coin_id, avg(ln(market_cap)) AS log_cap,
    avg(ln(total_volume / market_cap)) AS log_turnover,
    avg(abs(price_change_percentage_24h)) AS abs_change
FROM snapshots
WHERE market_cap > 0 AND total_volume > 0 AND price_change_percentage_24h IS NOT NULL
GROUP BY id
HAVING count(*) >= 10
