-- uses: snapshots
WITH days AS (
    SELECT ingestion_date AS closing_date, count(*) AS closing_coins,
        sum(market_cap)::BIGINT AS closing_market_cap
    FROM snapshots GROUP BY ingestion_date
), periods AS (
    SELECT unnest(['all', 'year', 'quarter', 'month', 'day']) AS period_level,
        unnest(['all', strftime(closing_date, '%Y'),
            strftime(closing_date, '%Y-Q') || quarter(closing_date),
            strftime(closing_date, '%Y-%m'), closing_date::VARCHAR]) AS period, *
    FROM days
)
SELECT * FROM periods
QUALIFY closing_date = max(closing_date) OVER (PARTITION BY period_level, period)
