SELECT article_id, section, char_offset, phrase, kind FROM date_phrases JOIN stored_news USING (doc)
