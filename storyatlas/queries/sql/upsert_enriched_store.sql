SELECT link, origin, seen_at, header, focus_location, if(focus_location IS NULL, NULL, by_frequency) AS focus_time,
       count(*) OVER (PARTITION BY link) AS versions
FROM placed_news JOIN focus_days USING (doc)
WHERE origin != 'feed' AND link IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY link ORDER BY seen_at DESC NULLS LAST, origin, article_id DESC, source_id DESC, record_no DESC)
