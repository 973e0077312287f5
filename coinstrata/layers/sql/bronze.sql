-- The raw history.
SELECT * FROM bronze_prices
