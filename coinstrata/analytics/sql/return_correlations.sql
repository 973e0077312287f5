-- uses: daily_returns, top_lists
WITH listed AS (
    SELECT * FROM daily_returns
    WHERE coin_id IN (
        SELECT coin_id FROM top_lists
        WHERE ingestion_date = (SELECT max(ingestion_date) FROM bronze_prices))
)
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS shared_days,
    CASE WHEN count(DISTINCT a.daily_return) > 1 AND count(DISTINCT b.daily_return) > 1
        THEN corr(a.daily_return, b.daily_return) END AS correlation
FROM listed a JOIN listed b ON a.ingestion_date = b.ingestion_date AND a.coin_id < b.coin_id
GROUP BY a.coin_id, b.coin_id
HAVING count(*) >= 20
