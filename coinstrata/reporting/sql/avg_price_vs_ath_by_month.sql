-- uses: labelled_facts
SELECT year, month, market_cap_category, avg(price_vs_ath_pct) AS avg_price_vs_ath,
    count(*) AS valued_facts
FROM labelled_facts
WHERE price_vs_ath_pct IS NOT NULL
GROUP BY ALL
