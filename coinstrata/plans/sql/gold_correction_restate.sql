-- uses: bronze=all_stored_and_delivered_rows, snapshots=merged_snapshots, facts_with_coins
SELECT *, ingestion_date IN (SELECT ingestion_date FROM incoming_prices) AS restated
FROM facts_with_coins
