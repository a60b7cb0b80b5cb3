WITH spans AS (
    SELECT *, sum(length(segment) + 1) OVER (PARTITION BY article_id ORDER BY seg) AS stop FROM split_segments
), segment_days AS (
    SELECT article_id, seg, segment, tag_date, arg_min(phrase, char_offset) AS phrase
    FROM spans JOIN resolve_dates USING (article_id)
    WHERE section = 'Details' AND char_offset BETWEEN stop - length(segment) - 1 AND stop - 1
    GROUP BY ALL
), segment_places AS (
    SELECT article_id, seg, min(name) AS place
    FROM place_mentions JOIN load_gazetteer USING (label)
    GROUP BY article_id, seg, label
)
SELECT article_id, seg, place, tag_date, phrase, segment, publication_date,
       place = focus_location AND tag_date = focus_time AS is_focus
FROM segment_days
JOIN segment_places USING (article_id, seg)
JOIN validate_articles USING (article_id)
JOIN locate_articles USING (article_id)
JOIN focus_time_by_frequency USING (article_id)
