WITH keywords AS (
    SELECT doc, list(term ORDER BY tf * idf DESC, term)[:3] AS topics
    FROM term_counts JOIN term_vocabulary USING (term)
    GROUP BY doc
)
SELECT message_id, record_no, focus_location, by_frequency AS focus_time, creation_date, link, category,
       pic_url AS picture, coalesce(topics, []) AS topics
FROM placed_news JOIN focus_days USING (doc) LEFT JOIN keywords USING (doc)
WHERE origin = 'feed' AND focus_location IS NOT NULL
