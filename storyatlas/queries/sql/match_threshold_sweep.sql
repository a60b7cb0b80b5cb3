SELECT threshold, coalesce(sum(mentions), 0)::BIGINT AS mentions, count(focus_location) AS located,
       count(*) FILTER (focus_location IS NOT NULL AND usual IS NULL) AS gained,
       count(*) FILTER (focus_location IS NULL AND usual IS NOT NULL) AS lost,
       count(*) FILTER (focus_location != usual) AS moved
FROM (SELECT doc, focus_location AS usual, unnest([85, 90, 95, 100]) AS threshold
      FROM placed_news WHERE origin = 'stored')
     LEFT JOIN (SELECT * FROM winning_places WHERE edition = 'current') USING (doc, threshold)
GROUP BY threshold
