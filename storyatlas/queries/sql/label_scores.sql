SELECT edition, threshold, doc, label, place, count(*) AS mentions, sum(points)::BIGINT AS score,
       min([seg, pos])[1] AS first_seg, min([seg, pos])[2] AS first_pos
FROM accepted_matches LEFT JOIN label_places USING (edition, label)
GROUP BY ALL
