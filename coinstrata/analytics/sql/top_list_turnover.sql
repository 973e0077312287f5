-- uses: top_lists, loaded_dates
SELECT ingestion_date, coin_id, previous_date,
    CASE WHEN later.list_position IS NULL THEN 'left' ELSE 'entered' END AS movement,
    coalesce(later.list_position, earlier.list_position) AS list_position
FROM top_lists later
FULL JOIN (
    SELECT d.ingestion_date, coin_id, list_position
    FROM top_lists t JOIN loaded_dates d ON d.previous_date = t.ingestion_date
) earlier USING (ingestion_date, coin_id)
JOIN loaded_dates USING (ingestion_date)
WHERE previous_date IS NOT NULL AND (later.list_position IS NULL OR earlier.list_position IS NULL)
