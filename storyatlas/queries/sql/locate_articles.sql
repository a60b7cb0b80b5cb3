SELECT article_id, focus_location FROM placed_news WHERE origin = 'stored'
