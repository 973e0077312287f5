-- uses: bronze=bronze_append_once, labelled_facts
WITH scoped AS (
    SELECT s.selection_id, f.*
    FROM report_selections s
    JOIN labelled_facts f
        ON (s.coin_names IS NULL OR list_contains(s.coin_names, f.name))
        AND (s.tiers IS NULL OR list_contains(s.tiers, f.market_cap_category))
        AND (s.date_from IS NULL OR f.ingestion_date >= s.date_from)
        AND (s.date_to IS NULL OR f.ingestion_date <= s.date_to)
        AND (s.is_weekend IS NULL OR f.is_weekend = s.is_weekend)
), names AS (
    SELECT selection_id, name, sum(market_cap) AS cap, avg(price_vs_ath_pct) AS versus_ath
    FROM report_selections LEFT JOIN scoped USING (selection_id) GROUP BY selection_id, name
)
SELECT selection_id, 'ath_by_coin' AS visual, name AS label, versus_ath AS amount
FROM names WHERE versus_ath IS NOT NULL
UNION ALL
SELECT selection_id, 'market_cap_by_tier', market_cap_category, sum(market_cap)::DOUBLE AS amount
FROM scoped GROUP BY selection_id, market_cap_category HAVING amount IS NOT NULL
UNION ALL
SELECT selection_id, 'market_cap_card', NULL, sum(cap)::DOUBLE FROM names GROUP BY selection_id
UNION ALL
SELECT selection_id, 'top_coin_card', first(name ORDER BY cap DESC NULLS LAST, name NULLS FIRST),
    max(cap)::DOUBLE
FROM names GROUP BY selection_id
