SELECT focus_location,
       row_number() OVER (PARTITION BY focus_location ORDER BY round(sum(weight), 9) DESC, term)::INT AS term_rank,
       term, sum(weight) AS score, count(*) AS articles
FROM tfidf_terms JOIN locate_articles USING (article_id) JOIN load_gazetteer ON name = focus_location
WHERE NOT list_contains(words, term)
GROUP BY focus_location, term
QUALIFY term_rank <= 10
