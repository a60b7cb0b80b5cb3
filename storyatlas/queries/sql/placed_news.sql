SELECT news.*, focus_location
FROM news LEFT JOIN (SELECT * FROM winning_places WHERE edition = 'current' AND threshold = 95) USING (doc)
