-- uses: prices
-- Each coin's return on the calendar day before, with its market cap on that day.
SELECT p.coin_id, p.ingestion_date, (p.price - e.price) / e.price AS daily_return,
    e.market_cap AS earlier_cap
FROM prices p JOIN prices e ON e.coin_id = p.coin_id AND e.ingestion_date = p.ingestion_date - 1
