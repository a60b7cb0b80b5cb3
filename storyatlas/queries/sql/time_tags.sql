SELECT * EXCLUDE (doc) FROM tagged_days WHERE article_id IS NOT NULL
