SELECT to_timestamp(start_second) AS window_start, to_timestamp(start_second + 86400) AS window_end,
       focus_location, count(*) AS articles
FROM (
    SELECT focus_location, (floor(epoch(seen_at) / 21600) - unnest(range(4))) * 21600 AS start_second
    FROM placed_news
    WHERE origin = 'feed' AND focus_location IS NOT NULL
)
GROUP BY ALL
