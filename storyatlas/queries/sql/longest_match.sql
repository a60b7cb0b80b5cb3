SELECT article_id, seg, pos, first_name AS name, label, span
FROM extend_phrase_matches
QUALIFY row_number() OVER (PARTITION BY article_id, seg, pos ORDER BY length(label) DESC, first_name) = 1
