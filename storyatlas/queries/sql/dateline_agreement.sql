SELECT *, CASE WHEN dateline_places = [] THEN 'unknown_dateline'
               WHEN focus_location IS NULL THEN 'unlocated'
               WHEN list_contains(dateline_places, focus_location) THEN 'agree'
               ELSE 'differ' END AS outcome
FROM (
    SELECT article_id, dateline, list_sort(list_distinct(list(place))) AS dateline_places
    FROM dateline_labels
    GROUP BY ALL
) JOIN locate_articles USING (article_id)
