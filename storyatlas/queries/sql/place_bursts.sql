WITH daily AS (
    SELECT focus_location, publication_date, count(*) AS articles FROM filter_located GROUP BY ALL
), with_history AS (
    SELECT *, (SELECT count(*) FROM filter_located AS earlier
               WHERE earlier.focus_location = daily.focus_location
                 AND daily.publication_date - earlier.publication_date BETWEEN 1 AND 28) AS history
    FROM daily
)
SELECT * EXCLUDE (history), history / 28 AS baseline
FROM with_history
WHERE articles >= 3 AND articles * 28 >= 3 * history
  AND publication_date - (SELECT min(publication_date) FROM daily) >= 28
