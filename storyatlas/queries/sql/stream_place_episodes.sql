WITH moments AS (
    SELECT focus_location, seen_at, count(*) AS articles,
           epoch_us(seen_at) - lag(epoch_us(seen_at)) OVER (PARTITION BY focus_location ORDER BY seen_at) AS gap
    FROM placed_news
    WHERE origin = 'feed' AND focus_location IS NOT NULL
    GROUP BY focus_location, seen_at
)
SELECT focus_location, min(seen_at) AS first_sent_at, max(seen_at) AS last_sent_at, sum(articles)::BIGINT AS articles
FROM (
    SELECT *, count(*) FILTER (gap > 86400e6) OVER (PARTITION BY focus_location ORDER BY seen_at) AS episode
    FROM moments
)
GROUP BY focus_location, episode
