SELECT article_id, label, place, score FROM location_scores WHERE place IS NOT NULL
