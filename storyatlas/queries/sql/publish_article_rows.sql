WITH grouped AS (
    SELECT *, min(article_id) OVER message AS first_article_id, count(pic_url) OVER message > 0 AS has_picture
    FROM articles
    WINDOW message AS (PARTITION BY source_path, if(source_path IS NULL, article_id, NULL))
), lines AS (
    SELECT *, array_to_string(list_transform(
               [row_no::VARCHAR, header, summary, detail, link, category, creation_date, pic_url]
                   [:7 + has_picture::INT],
               lambda v: if(regexp_matches(v, '[,"\r\n]'), '"' || replace(v, '"', '""') || '"', coalesce(v, ''))
           ), ',') || chr(10) AS line
    FROM grouped
)
SELECT first_article_id, source_path, count(*) AS records,
       ',Header,Summary,Detail,Link,Category,CreationDate' || if(has_picture, ',Pic_url', '') || chr(10)
           || string_agg(line, '' ORDER BY row_no, article_id) AS payload
FROM lines
GROUP BY first_article_id, source_path, has_picture
