SELECT article_id, placed_news.focus_location AS old_location, updated.focus_location AS new_location,
       CASE WHEN old_location IS NULL THEN 'gained' WHEN new_location IS NULL THEN 'lost' ELSE 'moved' END AS change
FROM placed_news
     LEFT JOIN (SELECT * FROM winning_places WHERE edition = 'next' AND threshold = 95) AS updated USING (doc)
WHERE origin = 'stored' AND old_location IS DISTINCT FROM new_location
