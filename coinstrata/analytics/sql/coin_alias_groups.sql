WITH RECURSIVE labels AS (
    SELECT id, 'name' AS kind, name AS label FROM bronze_prices WHERE name <> ''
    UNION
    SELECT id, 'symbol', upper(symbol) FROM bronze_prices WHERE symbol <> ''
), links AS (
    SELECT DISTINCT a.id AS near, b.id AS far FROM labels a JOIN labels b USING (kind, label)
), reachable (coin_id, member) AS (
    SELECT DISTINCT id, id FROM bronze_prices
    UNION
    SELECT coin_id, far FROM reachable JOIN links ON near = member
)
SELECT coin_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY coin_id
