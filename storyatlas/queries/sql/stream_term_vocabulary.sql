WITH received AS (
    SELECT doc, seen_at, count(*) OVER () AS n FROM news WHERE origin = 'feed'
)
SELECT term, count(*) AS df, min(seen_at) AS first_sent_at,
       ln((1 + n) / (1 + df)) + 1 AS idf, df > 0.9 * n AS too_common
FROM term_counts JOIN received USING (doc)
GROUP BY term, n
