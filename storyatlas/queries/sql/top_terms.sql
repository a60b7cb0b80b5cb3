SELECT article_id, row_number() OVER (PARTITION BY article_id ORDER BY weight DESC, term)::INT AS term_rank,
       term, weight
FROM tfidf_terms
QUALIFY term_rank <= 3
