SELECT token, name, first_ratio AS ratio, count(*) AS occurrences
FROM name_matches JOIN tokens USING (doc, seg, pos) JOIN stored_news USING (doc)
WHERE edition = 'current' AND first_ratio >= 95
GROUP BY ALL
