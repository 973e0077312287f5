-- uses: facts, dim_coin, dim_date
-- The facts with their coin's current attributes and their date's calendar attributes.
SELECT * FROM facts JOIN dim_coin USING (coin_id) JOIN dim_date USING (date_id, ingestion_date)
