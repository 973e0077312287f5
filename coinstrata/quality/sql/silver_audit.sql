-- uses: silver
-- The mean is rounded half up in whole hundredths.
SELECT ingestion_date, total_coins,
    round((cap / 1e9)::VARCHAR::DECIMAL(38, 22), 2)::DOUBLE AS total_market_cap_usd_bn,
    sign(units) * ((2 * abs(units) + valued) // (2 * valued)) / 100 AS avg_price_vs_ath_pct,
    cap_categories
FROM (
    SELECT ingestion_date, count(*) AS total_coins, sum(market_cap) AS cap,
        sum((price_vs_ath_pct * 100)::HUGEINT) AS units, count(price_vs_ath_pct) AS valued,
        count(DISTINCT market_cap_category) AS cap_categories
    FROM silver
    GROUP BY ALL)
ORDER BY 1 DESC
