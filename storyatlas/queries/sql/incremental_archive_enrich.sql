SELECT file_path, count(doc) AS articles, count(focus_location) AS located,
       min(by_frequency) FILTER (focus_location IS NOT NULL) AS first_focus_time,
       max(by_frequency) FILTER (focus_location IS NOT NULL) AS last_focus_time
FROM archive_files
     LEFT JOIN (SELECT * FROM placed_news JOIN focus_days USING (doc) WHERE origin = 'archive') ON source_id = file_path
WHERE ends_with(file_path, '.csv')
GROUP BY file_path
