SELECT doc, article_id, row_number() OVER (PARTITION BY doc ORDER BY n)::INT - 1 AS pos, token
FROM (
    SELECT doc, article_id, unnest(pieces) AS token, generate_subscripts(pieces, 1) AS n
    FROM (SELECT *, regexp_extract_all(lower(replace(body, chr(173), '')), '[^\pZ\t-\r\x85]+') AS pieces FROM news)
)
WHERE token NOT IN ('a', 'an', 'the', 'and', 'but', 'to', 'of', 'at', 'in', 'on', 'with', 'for', 'by', 'from', 'said')
