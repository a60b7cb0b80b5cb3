SELECT category, len(list_filter(lags, lambda lag: lag < 0)) AS earlier,
       len(list_filter(lags, lambda lag: lag = 0)) AS same_day, len(list_filter(lags, lambda lag: lag > 0)) AS later,
       lags[(len(lags) * 10 + 99) // 100] AS lag_p10,
       lags[(len(lags) * 50 + 99) // 100] AS lag_p50,
       lags[(len(lags) * 90 + 99) // 100] AS lag_p90
FROM (
    SELECT category, list_sort(list((by_frequency - creation_date)::INT)) AS lags
    FROM focus_days JOIN stored_news USING (doc)
    WHERE creation_date IS NOT NULL AND mentions > 0
    GROUP BY category
)
