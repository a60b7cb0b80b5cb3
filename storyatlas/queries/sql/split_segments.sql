SELECT article_id, (n - 1)::INT AS seg, segment
FROM articles, unnest(string_split(replace(detail, '?', '.'), '.')) WITH ORDINALITY AS split(segment, n)
