SELECT label, count(*) AS articles, count(*) FILTER (focus_location IS NULL) AS unlocated,
       min(creation_date) AS first_seen, max(creation_date) AS last_seen
FROM dateline_labels JOIN placed_news USING (article_id)
WHERE label IS NOT NULL AND place IS NULL
GROUP BY label
