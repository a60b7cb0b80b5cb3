SELECT edition, threshold, doc, sum(mentions)::BIGINT AS mentions,
       coalesce(first(place ORDER BY score DESC, first_seg, first_pos),
                first(place ORDER BY score DESC, label DESC) FILTER (place IS NOT NULL)) AS focus_location
FROM label_scores
GROUP BY ALL
