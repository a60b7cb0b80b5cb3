-- The articles of all three deliveries under one number, "doc", with the footer split off.
SELECT row_number() OVER (ORDER BY origin, source_id, record_no) AS doc, *,
       if(origin = 'stored', try_cast(source_id AS BIGINT), NULL) AS article_id,
       if(origin = 'feed', try_cast(source_id AS BIGINT), NULL) AS message_id,
       regexp_replace(detail, '(^|\n)Published in[^\n]*[\pZ\t-\r\x85]*$', '\1') AS body
FROM union_article_batches
