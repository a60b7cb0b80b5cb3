WITH cleaned AS (
    SELECT doc,
           string_agg(token, ' ' ORDER BY pos) FILTER (seg < 0) AS header_tokens,
           string_agg(token, ' ' ORDER BY seg, pos) FILTER (seg >= 0) AS detail_tokens,
           count(*) FILTER (seg >= 0 AND token != lower(spelling)) AS changed
    FROM tokens
    GROUP BY doc
)
SELECT article_id,
       if(header IS NULL, NULL, coalesce(header_tokens, '')) AS clean_header,
       if(detail IS NULL, NULL, coalesce(detail_tokens, '')) AS clean_detail,
       coalesce(changed, 0) AS lemmatized
FROM stored_news LEFT JOIN cleaned USING (doc)
