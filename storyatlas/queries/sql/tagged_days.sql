SELECT doc, article_id, tag_date, count(*) OVER same_day AS mentions, section, char_offset,
       section_weight * mentions / greatest(char_offset, 1) AS weight
FROM resolved_phrases
WINDOW same_day AS (PARTITION BY doc, tag_date)
QUALIFY row_number() OVER (PARTITION BY doc, tag_date ORDER BY section_order, char_offset) = 1
