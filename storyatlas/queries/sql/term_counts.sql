SELECT doc, article_id, term, count(*) AS tf
FROM (SELECT doc, article_id, unnest(regexp_extract_all(token, '[\pL\pN_]{2,}')) AS term FROM topic_words)
WHERE term NOT IN (SELECT word FROM stop_words)
GROUP BY ALL
