-- uses: labelled_facts
WITH names AS (
    SELECT market_cap_category AS selected_tier, name, sum(market_cap) AS cap,
        avg(price_vs_ath_pct) AS versus_ath
    FROM labelled_facts
    GROUP BY ALL
)
SELECT selected_tier, 'ath_by_coin' AS visual, name AS label, versus_ath AS amount
FROM names WHERE versus_ath IS NOT NULL
UNION ALL
SELECT selected_tier, 'market_cap_card', NULL, sum(cap)::DOUBLE FROM names GROUP BY selected_tier
UNION ALL
SELECT selected_tier, 'top_coin_card', first(name ORDER BY cap DESC NULLS LAST, name NULLS FIRST),
    max(cap)::DOUBLE
FROM names GROUP BY selected_tier
