-- uses: checked_responses
WITH runs AS (
    SELECT ingestion_ts, ingestion_date, count(*) AS responses,
        count(*) FILTER (verdict = 'ok') AS good_responses,
        coalesce(sum(record_count) FILTER (verdict = 'ok'), 0)::BIGINT AS records_fetched
    FROM checked_responses
    GROUP BY ALL
), outcomes AS (
    SELECT *,
        CASE
            WHEN good_responses = 0 THEN 'FAILED'
            WHEN ingestion_date IN (SELECT ingestion_date FROM bronze_prices) THEN 'SKIPPED'
            WHEN ingestion_ts IN (
                SELECT min(ingestion_ts) FROM runs WHERE good_responses > 0 GROUP BY ingestion_date
            ) THEN 'LOADED'
            ELSE 'SKIPPED'
        END AS outcome
    FROM runs
)
SELECT *, CASE WHEN outcome = 'LOADED' THEN records_fetched ELSE 0 END AS records_written
FROM outcomes
