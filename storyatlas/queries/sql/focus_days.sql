SELECT doc, count(tag_date) AS days_named,
       coalesce(first(tag_date ORDER BY mentions DESC, tag_date), creation_date) AS by_frequency,
       coalesce(max(mentions), 0) AS mentions,
       coalesce(first(tag_date ORDER BY weight DESC, tag_date), creation_date) AS by_position,
       max(weight) AS weight
FROM news LEFT JOIN tagged_days USING (doc)
GROUP BY doc, creation_date
