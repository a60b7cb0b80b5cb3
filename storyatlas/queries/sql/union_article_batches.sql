SELECT 'stored' AS origin, article_id::VARCHAR AS source_id, 0 AS record_no, scraped_at AS seen_at,
       row_no, header, summary, detail, link, category, publication_date AS creation_date, pic_url
FROM articles JOIN validate_articles USING (article_id)
UNION ALL
SELECT 'archive', file_path, record_no, modified_at,
       row_no, header, summary, detail, link, category, creation_date, pic_url
FROM scan_archive JOIN archive_files USING (file_path)
UNION ALL
SELECT 'feed', message_id::VARCHAR, record_no, sent_at,
       row_no, header, summary, detail, link, category, creation_date, pic_url
FROM land_feed_articles
