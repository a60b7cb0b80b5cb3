WITH entries AS (
    SELECT article_id, focus_location, focus_time, link, term, weight
    FROM filter_located JOIN focus_time_by_frequency USING (article_id) JOIN tfidf_terms USING (article_id)
), peers AS (
    SELECT a.article_id, b.article_id AS related_id, sum(a.weight * b.weight) AS similarity
    FROM entries AS a JOIN entries AS b USING (focus_location, focus_time, term)
    WHERE a.article_id != b.article_id AND coalesce(a.link != b.link, true)
    GROUP BY ALL
)
SELECT article_id,
       row_number() OVER (PARTITION BY article_id ORDER BY round(similarity, 9) DESC, related_id)::INT AS peer_rank,
       related_id, similarity
FROM peers
QUALIFY peer_rank <= 3
