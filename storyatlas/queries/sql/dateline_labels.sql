WITH pieces AS (
    SELECT article_id, dateline, unnest(string_split(dateline, '/')) AS piece
    FROM (SELECT *, regexp_extract(replace(detail, chr(173), ''), '^([^:]*):', 1) AS dateline FROM articles)
    WHERE length(dateline) <= 80 AND regexp_matches(dateline, '\p{Lu}') AND NOT regexp_matches(dateline, '[\r\n\p{Ll}]')
), labels AS (
    SELECT piece, string_agg(coalesce(lemma, spelling), ' ' ORDER BY n) AS label
    FROM (SELECT DISTINCT piece FROM pieces),
         unnest(regexp_extract_all(lower(piece), '[\pL\pN_]+')) WITH ORDINALITY AS split(spelling, n)
         LEFT JOIN best_lemmas ON form = spelling
    WHERE spelling NOT IN (SELECT word FROM stop_words)
    GROUP BY piece
)
SELECT DISTINCT article_id, dateline, label, place
FROM pieces LEFT JOIN labels USING (piece)
     LEFT JOIN (SELECT * FROM label_places WHERE edition = 'current') USING (label)
