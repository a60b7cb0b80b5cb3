SELECT article_id, by_frequency AS focus_time, mentions FROM focus_days JOIN stored_news USING (doc)
