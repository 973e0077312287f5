-- uses: prices
SELECT coin_id, ingestion_date,
    list_reduce(so_far, lambda ema, latest: 2 / 13 * latest + (1 - 2 / 13) * ema) AS ema_12,
    list_reduce(so_far, lambda ema, latest: 2 / 27 * latest + (1 - 2 / 27) * ema) AS ema_26
FROM (
    SELECT *, list(price) OVER (PARTITION BY coin_id ORDER BY ingestion_date) AS so_far
    FROM prices)
