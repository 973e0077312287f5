-- The objects of each answered response whose body is an array of objects; else null.
SELECT response_id, ingestion_ts, timezone('UTC', ingestion_ts)::DATE AS ingestion_date,
    http_status,
    CASE WHEN len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) = 0
        THEN items END AS objects
FROM (
    SELECT *,
        CASE WHEN json_type(document) = 'ARRAY' THEN json_extract(document, '$[*]') END AS items
    FROM (
        SELECT *, CASE WHEN http_status < 400 AND json_valid(body) THEN body END AS document
        FROM market_responses))
