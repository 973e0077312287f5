-- uses: bronze=bronze_with_responses, facts, dim_coin
SELECT coin_id, ingestion_date, date_id, name, market_cap_category,
    facts.* EXCLUDE (coin_id, ingestion_date, date_id)
FROM facts JOIN dim_coin USING (coin_id)
