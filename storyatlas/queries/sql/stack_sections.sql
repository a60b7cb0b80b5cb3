SELECT * EXCLUDE (doc, creation_date) FROM sections WHERE article_id IS NOT NULL AND section_text IS NOT NULL
