-- uses: labelled_facts
WITH any_tier AS (
    SELECT s.selection_id, f.*,
        s.tiers IS NULL OR list_contains(s.tiers, f.market_cap_category) AS in_scope
    FROM report_selections s
    JOIN labelled_facts f
        ON (s.coin_names IS NULL OR list_contains(s.coin_names, f.name))
        AND (s.date_from IS NULL OR f.ingestion_date >= s.date_from)
        AND (s.date_to IS NULL OR f.ingestion_date <= s.date_to)
        AND (s.is_weekend IS NULL OR f.is_weekend = s.is_weekend)
), totals AS (
    SELECT selection_id, count(*) AS facts, sum(market_cap) AS cap, sum(total_volume) AS volume,
        avg(price_vs_ath_pct) AS versus_ath, avg(price_change_pct_7d) AS change
    FROM any_tier WHERE in_scope GROUP BY selection_id
), large AS (
    SELECT selection_id, sum(market_cap) AS large_cap
    FROM any_tier WHERE market_cap_category = 'Large Cap' GROUP BY selection_id
), leaders AS (
    SELECT selection_id, name
    FROM any_tier WHERE in_scope GROUP BY selection_id, name
    QUALIFY row_number() OVER (
        PARTITION BY selection_id ORDER BY sum(market_cap) DESC NULLS LAST, name NULLS FIRST) = 1
)
SELECT selection_id, coalesce(facts, 0) AS fact_count, cap::BIGINT AS total_market_cap,
    volume::BIGINT AS total_volume_24h, versus_ath AS avg_price_vs_ath, name AS top_coin,
    change AS avg_price_change_7d, 100 * large_cap / nullif(cap, 0) AS large_cap_dominance
FROM report_selections
LEFT JOIN totals USING (selection_id)
LEFT JOIN large USING (selection_id)
LEFT JOIN leaders USING (selection_id)
