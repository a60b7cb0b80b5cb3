SELECT article_id, body,
       nullif(regexp_replace(detail[length(body) + 1:], '(?s)\r?\n.*', ''), '') AS footer,
       if(len(lines) > 1, array_to_string(lines[:len(lines) - 2] || lines[-1:], chr(10)), detail) AS body_by_position
FROM (SELECT *, string_split(detail, chr(10)) AS lines FROM stored_news)
