SELECT article_id, by_position AS focus_time, weight FROM focus_days JOIN stored_news USING (doc)
