WITH located AS (
    SELECT * FROM placed_news WHERE origin = 'stored' AND focus_location IS NOT NULL
), keywords AS (
    SELECT doc, list(term ORDER BY tf * (ln((1 + n) / (1 + df)) + 1) DESC, term)[:3] AS topics
    FROM (
        SELECT *, count(*) OVER (PARTITION BY term) AS df, (SELECT count(*) FROM located) AS n
        FROM term_counts SEMI JOIN located USING (doc)
    )
    WHERE df <= 0.9 * n
    GROUP BY doc
)
SELECT article_id, focus_location, by_frequency AS focus_time, creation_date, header, summary, body AS details,
       link, category, pic_url AS picture, coalesce(topics, []) AS topics
FROM located JOIN focus_days USING (doc) LEFT JOIN keywords USING (doc)
