-- uses: facts, dim_coin
SELECT * FROM facts JOIN dim_coin USING (coin_id)
