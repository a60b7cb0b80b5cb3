SELECT article_id, seg, pos, label, span, points
FROM accepted_matches JOIN stored_news USING (doc)
WHERE edition = 'current' AND threshold = 95
