WITH calendar AS (
    SELECT unnest(generate_series(min(folder_date), max(folder_date), INTERVAL 1 DAY))::DATE AS day FROM scan_archive
), uncovered AS (
    SELECT file_section, day
    FROM (SELECT DISTINCT file_section FROM scan_archive WHERE folder_date IS NOT NULL), calendar
    EXCEPT
    SELECT file_section, folder_date FROM scan_archive
)
SELECT file_section, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days
FROM (SELECT *, day - row_number() OVER (PARTITION BY file_section ORDER BY day)::INT AS run FROM uncovered)
GROUP BY file_section, run
