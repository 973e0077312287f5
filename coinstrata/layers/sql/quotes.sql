-- uses: bronze
-- Bronze rows with last_updated as an instant.
SELECT * REPLACE (
    CASE
        WHEN regexp_full_match(trim(last_updated), '\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)')
            THEN try_cast(trim(last_updated) AS TIMESTAMPTZ)
        WHEN regexp_full_match(trim(last_updated), '\d{4}-\d\d-\d\d([T ][\d:.]+)?')
            THEN timezone('UTC', try_cast(trim(last_updated) AS TIMESTAMP))
    END AS last_updated)
FROM bronze
