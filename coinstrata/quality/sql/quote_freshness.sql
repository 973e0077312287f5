-- uses: snapshots
SELECT ingestion_date, count(*) AS coins, count(*) - count(age) AS unreadable_quotes,
    count(*) FILTER (age < 0) AS future_quotes, count(*) FILTER (age > 86400) AS stale_quotes,
    median(age) AS median_age_seconds, max(age) AS max_age_seconds
FROM (SELECT *, (epoch_us(ingestion_ts) - epoch_us(last_updated)) / 1e6 AS age FROM snapshots)
GROUP BY ingestion_date
