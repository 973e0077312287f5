-- uses: labelled_facts, silver_audit
-- The mean dominance is rounded half up in whole ten-thousandths.
SELECT ingestion_date, year, month_name, coins AS total_coins,
    total_market_cap_usd_bn AS market_cap_usd_bn, avg_price_vs_ath_pct AS avg_vs_ath_pct,
    sign(units) * ((2 * abs(units) + valued) // (2 * valued)) / 10000 AS avg_dominance_pct
FROM (
    SELECT ingestion_date, year, month_name, count(DISTINCT coin_id) AS coins,
        sum((market_dominance_pct * 10000)::HUGEINT) AS units, count(market_dominance_pct) AS valued
    FROM labelled_facts
    GROUP BY ALL)
JOIN silver_audit USING (ingestion_date)
ORDER BY 1 DESC
