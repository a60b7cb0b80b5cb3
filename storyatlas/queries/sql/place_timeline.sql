SELECT focus_location, focus_time, count(*) AS articles, count(DISTINCT link) AS links,
       min(publication_date) AS first_published, max(publication_date) AS last_published,
       first(article_id ORDER BY publication_date NULLS LAST, article_id) AS lead_article_id,
       first(header ORDER BY publication_date NULLS LAST, article_id) AS lead_header
FROM filter_located JOIN focus_time_by_frequency USING (article_id)
WHERE focus_time IS NOT NULL
GROUP BY ALL
