WITH wordings AS (
    SELECT article_id, label, string_agg(token, ' ' ORDER BY clean_tokens.pos) AS written
    FROM place_mentions JOIN clean_tokens USING (article_id, seg)
    WHERE clean_tokens.pos - place_mentions.pos BETWEEN 0 AND span - 1
    GROUP BY article_id, seg, place_mentions.pos, label
)
SELECT place, written, count(*) AS mentions, count(DISTINCT article_id) AS articles, min(article_id) AS first_article_id
FROM wordings JOIN label_places USING (label)
WHERE edition = 'current' AND written != label
GROUP BY ALL
