-- uses: dim_coin
SELECT *,
    CASE
        WHEN coin_id NOT IN (SELECT coin_id FROM stored_coins) THEN 'inserted'
        WHEN coin_id IN (SELECT coin_id FROM (FROM dim_coin INTERSECT FROM stored_coins))
            THEN 'unchanged'
        ELSE 'updated'
    END AS merge_action
FROM dim_coin
UNION ALL
SELECT *, 'kept' FROM stored_coins ANTI JOIN dim_coin USING (coin_id)
