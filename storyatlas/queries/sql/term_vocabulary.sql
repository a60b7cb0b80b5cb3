SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_index, count(*) AS df, sum(tf)::BIGINT AS occurrences,
       ln((1 + (SELECT count(*) FROM articles)) / (1 + count(*))) + 1 AS idf
FROM term_counts
WHERE article_id IS NOT NULL
GROUP BY term
HAVING count(*) <= 0.9 * (SELECT count(*) FROM articles)
