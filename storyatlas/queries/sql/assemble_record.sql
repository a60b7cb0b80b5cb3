WITH tags AS (
    SELECT doc,
           list(tag ORDER BY char_offset) FILTER (section = 'Header') AS in_header,
           list(tag ORDER BY char_offset) FILTER (section = 'Summary') AS in_summary,
           list(tag ORDER BY char_offset) FILTER (section = 'Details') AS in_details
    FROM (SELECT *, struct_pack(phrase, char_offset, tag_date) AS tag FROM resolved_phrases)
    GROUP BY doc
)
SELECT article_id, focus_location, by_position AS focus_time, creation_date,
       {'text': header, 'tags': coalesce(in_header, [])} AS header,
       {'text': summary, 'tags': coalesce(in_summary, [])} AS summary,
       {'text': body, 'tags': coalesce(in_details, [])} AS details,
       link, category, pic_url AS picture
FROM placed_news JOIN focus_days USING (doc) LEFT JOIN tags USING (doc)
WHERE origin = 'stored' AND focus_location IS NOT NULL
