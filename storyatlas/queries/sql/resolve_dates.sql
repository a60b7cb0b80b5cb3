SELECT article_id, section, char_offset, phrase, kind, tag_date FROM resolved_phrases WHERE article_id IS NOT NULL
