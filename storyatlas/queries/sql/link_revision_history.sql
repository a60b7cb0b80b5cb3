WITH worded AS (
    SELECT link, seen_at, focus_location, if(focus_location IS NULL, NULL, by_frequency) AS focus_time,
           [coalesce(header, ''), coalesce(summary, ''), coalesce(detail, '')] AS wording,
           row_number() OVER (PARTITION BY link ORDER BY seen_at NULLS FIRST, origin, source_id, record_no) AS n
    FROM placed_news JOIN focus_days USING (doc)
    WHERE link IS NOT NULL
), numbered AS (
    SELECT *, (sum(opens::INT) OVER (PARTITION BY link ORDER BY n))::BIGINT AS revision
    FROM (SELECT *, wording IS DISTINCT FROM lag(wording) OVER (PARTITION BY link ORDER BY n) AS opens FROM worded)
), revisions AS (
    SELECT *, count(*) OVER (PARTITION BY link, revision) AS sightings FROM numbered QUALIFY opens
)
SELECT link, revision, sightings, seen_at AS valid_from, lead(seen_at) OVER story AS valid_to,
       lead(revision) OVER story IS NULL AS is_current, focus_location, focus_time,
       revision > 1 AND (focus_location IS DISTINCT FROM lag(focus_location) OVER story
                         OR focus_time IS DISTINCT FROM lag(focus_time) OVER story) AS focus_changed
FROM revisions
WINDOW story AS (PARTITION BY link ORDER BY revision)
