WITH RECURSIVE links AS (
    SELECT unnest([name, other_name]) AS name, unnest([other_name, name]) AS other_name FROM gazetteer_confusable_names
), reached(start_name, name) AS (
    SELECT name, name FROM load_gazetteer
    UNION
    SELECT start_name, other_name FROM reached JOIN links USING (name)
), counted AS (
    SELECT name, first_name, count(article_id) AS articles
    FROM (SELECT name, min(start_name) AS first_name FROM reached GROUP BY ALL)
         LEFT JOIN locate_articles ON focus_location = name
    GROUP BY ALL
)
SELECT name, articles, first(name) OVER (PARTITION BY first_name ORDER BY articles DESC, name) AS main_name,
       count(*) OVER (PARTITION BY first_name) AS cluster_size,
       sum(articles) OVER (PARTITION BY first_name)::BIGINT AS cluster_articles
FROM counted
