WITH loads AS (
    SELECT ingestion_date, count(*) AS records, list(DISTINCT id) AS ids
    FROM bronze_prices
    GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY))::DATE
        AS calendar_date
    FROM loads
)
SELECT calendar_date, coalesce(own.records, 0) AS total_records, coalesce(len(own.ids), 0) AS coins,
    own.records IS NULL AS is_missing, previous.ingestion_date AS previous_loaded_date,
    100 * coalesce(len(list_intersect(own.ids, previous.ids)), 0) / len(previous.ids)
        AS coverage_pct
FROM calendar
LEFT JOIN loads own ON own.ingestion_date = calendar_date
ASOF LEFT JOIN loads previous ON calendar_date > previous.ingestion_date
