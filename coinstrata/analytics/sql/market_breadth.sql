-- uses: snapshots
SELECT *,
    (sum(advancing - declining) OVER (ORDER BY ingestion_date))::BIGINT AS advance_decline_line
FROM (
    SELECT ingestion_date, count(*) AS coins,
        count(*) FILTER (price_change_percentage_24h > 0) AS advancing,
        count(*) FILTER (price_change_percentage_24h < 0) AS declining,
        count(*) FILTER (ath > 0 AND current_price >= ath) AS at_high,
        100 * coalesce(sum(total_volume) FILTER (price_change_percentage_24h > 0), 0)
            / nullif(sum(total_volume) FILTER (price_change_percentage_24h <> 0), 0)
            AS advancing_volume_pct
    FROM snapshots
    GROUP BY ingestion_date)
