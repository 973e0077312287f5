-- uses: dim_coin
SELECT * FROM dim_coin ORDER BY current_rank NULLS FIRST, coin_id
