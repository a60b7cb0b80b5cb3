SELECT article_id, tag_date, weight, weight / sum(weight) OVER (PARTITION BY article_id) AS share FROM time_tags
