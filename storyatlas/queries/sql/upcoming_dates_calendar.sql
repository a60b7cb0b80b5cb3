SELECT focus_location, tag_date, count(*) AS articles, sum(mentions)::BIGINT AS mentions,
       min(publication_date) AS first_announced, max(tag_date - publication_date)::INT AS notice_days
FROM time_tags JOIN filter_located USING (article_id)
WHERE tag_date > publication_date
GROUP BY ALL
