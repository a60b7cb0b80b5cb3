WITH mentioned AS (
    SELECT article_id, place, count(*) OVER (PARTITION BY place) AS own FROM validate_locations
)
SELECT a.place AS place_a, b.place AS place_b, count(*) AS articles,
       count(*) * (SELECT count(DISTINCT article_id) FROM mentioned) / (a.own * b.own) AS lift
FROM mentioned AS a JOIN mentioned AS b USING (article_id)
WHERE a.place < b.place
GROUP BY a.place, b.place, a.own, b.own
HAVING count(*) >= 2
