SELECT category, count(*) AS articles,
       count(*) FILTER (article_id IN (SELECT article_id FROM clean_tokens)) AS with_tokens,
       count(*) FILTER (article_id IN (SELECT article_id FROM place_mentions)) AS with_mentions,
       count(focus_location) AS located,
       count(focus_location) FILTER (article_id IN (SELECT article_id FROM resolve_dates)) AS dated_from_text
FROM articles JOIN locate_articles USING (article_id)
GROUP BY category
