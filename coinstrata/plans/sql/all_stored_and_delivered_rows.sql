SELECT *, false AS is_delivered FROM bronze_prices
UNION ALL BY NAME
SELECT *, true AS is_delivered FROM incoming_prices
