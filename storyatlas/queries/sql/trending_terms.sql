WITH weekly AS (
    SELECT date_trunc('week', publication_date)::DATE AS week_start, term, count(*) AS articles
    FROM tfidf_terms JOIN validate_articles USING (article_id)
    GROUP BY ALL
), compared AS (
    SELECT weekly.*, coalesce(earlier.articles, 0) AS previous_articles,
           (weekly.articles + 1) / (previous_articles + 1) AS growth
    FROM weekly LEFT JOIN weekly AS earlier ON earlier.term = weekly.term AND earlier.week_start = weekly.week_start - 7
)
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, articles DESC, term)::INT AS term_rank,
       term, articles, previous_articles, growth
FROM compared
WHERE week_start > (SELECT min(week_start) FROM weekly)
QUALIFY term_rank <= 10
