SELECT article_id, pos, token FROM topic_words WHERE article_id IS NOT NULL
