SELECT doc_id, source, md5(whole) AS content,
       unnest(string_split(whole, chr(10))) AS line,
       generate_subscripts(string_split(whole, chr(10)), 1) AS position
FROM (SELECT doc_id, source, coalesce(text, '') AS whole FROM documents)
