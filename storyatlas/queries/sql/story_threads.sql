WITH RECURSIVE members AS (
    SELECT * FROM filter_located WHERE publication_date IS NOT NULL
), keywords AS (
    SELECT * FROM members JOIN top_terms USING (article_id) JOIN load_gazetteer ON name = focus_location
    WHERE NOT list_contains(words, term)
), links AS (
    SELECT DISTINCT a.article_id, b.article_id AS other_id
    FROM keywords AS a JOIN keywords AS b USING (focus_location, term)
    WHERE abs(a.publication_date - b.publication_date) <= 3
), reached(start_id, article_id) AS (
    SELECT article_id, article_id FROM members
    UNION
    SELECT start_id, other_id FROM reached JOIN links USING (article_id) WHERE start_id < other_id
)
SELECT article_id, focus_location, thread_id, count(*) OVER thread AS thread_size,
       min(publication_date) OVER thread AS first_published, max(publication_date) OVER thread AS last_published
FROM members JOIN (SELECT article_id, min(start_id) AS thread_id FROM reached GROUP BY ALL) USING (article_id)
WINDOW thread AS (PARTITION BY thread_id)
