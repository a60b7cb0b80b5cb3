SELECT article_id, term, tf, tf * idf / sqrt(sum((tf * idf) ^ 2) OVER (PARTITION BY article_id)) AS weight
FROM term_counts JOIN term_vocabulary USING (term)
WHERE article_id IS NOT NULL
