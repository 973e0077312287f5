-- uses: daily_returns
SELECT coin_id, count(*) AS paired_days,
    CASE WHEN count(DISTINCT market_return) > 1 THEN regr_slope(daily_return, market_return) END
        AS beta,
    CASE WHEN count(DISTINCT market_return) > 1 AND count(DISTINCT daily_return) > 1
        THEN corr(daily_return, market_return) END AS correlation
FROM daily_returns
JOIN (
    SELECT ingestion_date, sum(daily_return * earlier_cap) / sum(earlier_cap) AS market_return
    FROM daily_returns
    WHERE earlier_cap > 0
    GROUP BY ingestion_date) USING (ingestion_date)
GROUP BY coin_id
HAVING count(*) >= 20
