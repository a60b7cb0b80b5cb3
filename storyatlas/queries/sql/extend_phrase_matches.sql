SELECT article_id, seg, pos, label, span, count(*) AS names, min(name) AS first_name
FROM name_matches JOIN stored_news USING (doc)
WHERE edition = 'current' AND first_ratio >= 95
GROUP BY ALL
