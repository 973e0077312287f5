-- uses: bronze=stored_and_delivered_rows, quotes
-- The winner of each coin and date; the stored row wins a tie.
SELECT * EXCLUDE (is_delivered),
    CASE
        WHEN bool_and(is_delivered) OVER coin_day THEN 'inserted'
        WHEN is_delivered THEN 'updated'
        ELSE 'kept'
    END AS merge_action
FROM quotes
WINDOW coin_day AS (PARTITION BY id, ingestion_date)
QUALIFY row_number() OVER (
    coin_day ORDER BY last_updated DESC NULLS LAST, ingestion_ts DESC, is_delivered) = 1
