SELECT link, message_id, seen_at AS sent_at, header, focus_location,
       count(*) OVER (PARTITION BY link) AS versions, min(seen_at) OVER (PARTITION BY link) AS first_sent_at
FROM placed_news
WHERE origin = 'feed' AND link IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY link ORDER BY seen_at DESC, message_id DESC, record_no DESC) = 1
