-- uses: top_lists
SELECT *,
    round((market_cap / nullif(sum(market_cap) OVER (PARTITION BY ingestion_date), 0) * 100)
        ::VARCHAR::DECIMAL(38, 22), 4)::DOUBLE AS market_dominance_pct
FROM top_lists
