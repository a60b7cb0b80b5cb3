SELECT article_id, focus_location, mentions
FROM winning_places JOIN stored_news USING (doc)
WHERE edition = 'current' AND threshold = 95
