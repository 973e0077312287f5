-- The rows of bronze and of the delivery, on the delivered dates.
SELECT *, false AS is_delivered
FROM bronze_prices
WHERE ingestion_date IN (SELECT ingestion_date FROM incoming_prices)
UNION ALL BY NAME
SELECT * EXCLUDE (fully_diluted_valuation), true AS is_delivered FROM incoming_prices
