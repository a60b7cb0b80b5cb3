SELECT article_id, focus_location, creation_date AS publication_date, header, link
FROM placed_news
WHERE origin = 'stored' AND focus_location IS NOT NULL
