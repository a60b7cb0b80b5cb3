SELECT category, count(*) AS articles,
       count(*) FILTER (by_position = by_frequency) AS agree,
       count(*) FILTER (by_position < by_frequency) AS position_earlier,
       count(*) FILTER (by_position > by_frequency) AS position_later,
       avg(abs(by_position - by_frequency)) AS mean_gap_days
FROM focus_days JOIN stored_news USING (doc)
WHERE days_named >= 2
GROUP BY category
