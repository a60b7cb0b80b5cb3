SELECT article_id, label, place, mentions, score, first_seg, first_pos
FROM label_scores JOIN stored_news USING (doc)
WHERE edition = 'current' AND threshold = 95
