SELECT article_id, row_no, nullif(header, '') AS header, nullif(summary, '') AS summary, nullif(detail, '') AS detail,
       nullif(link, '') AS link, nullif(category, '') AS category, publication_date AS creation_date,
       nullif(pic_url, '') AS pic_url
FROM articles JOIN validate_articles USING (article_id)
