-- uses: labelled_facts
SELECT 'ath_by_coin' AS visual, name AS label, avg(price_vs_ath_pct) AS amount
FROM labelled_facts GROUP BY name HAVING amount IS NOT NULL
UNION ALL
SELECT 'market_cap_by_tier', market_cap_category, sum(market_cap)::DOUBLE AS amount
FROM labelled_facts GROUP BY market_cap_category HAVING amount IS NOT NULL
UNION ALL
SELECT 'market_cap_card', NULL, sum(market_cap)::DOUBLE FROM labelled_facts
UNION ALL
SELECT 'top_coin_card', first(name ORDER BY cap DESC NULLS LAST, name NULLS FIRST), max(cap)::DOUBLE
FROM (SELECT name, sum(market_cap) AS cap FROM labelled_facts GROUP BY name)
