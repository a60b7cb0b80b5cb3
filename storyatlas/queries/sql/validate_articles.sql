WITH dates AS (
    SELECT *,
           try_cast(regexp_extract(creation_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS column_date,
           try_cast(regexp_extract(source_path, '(?:^|/)(\d{4}-\d\d-\d\d)/[^/]*$', 1) AS DATE) AS folder_date
    FROM articles
)
SELECT article_id,
       coalesce(column_date, folder_date) AS publication_date,
       CASE WHEN column_date IS NOT NULL THEN 'column' WHEN folder_date IS NOT NULL THEN 'folder' ELSE 'none' END
           AS date_source,
       list_filter([
           if(regexp_matches(header, '[^\pZ\t-\r\x85]'), NULL, 'no_header'),
           if(regexp_matches(summary, '[^\pZ\t-\r\x85]'), NULL, 'no_summary'),
           if(regexp_matches(detail, '[^\pZ\t-\r\x85]'), NULL, 'no_detail'),
           if(regexp_matches(link, '[^\pZ\t-\r\x85]'), NULL, 'no_link'),
           if(creation_date IS NOT NULL AND column_date IS NULL, 'bad_date', NULL),
           if(publication_date IS NULL, 'no_date', NULL)
       ], lambda problem: problem IS NOT NULL) AS problems,
       NOT list_has_any(problems, ['no_detail', 'no_date']) AS accepted
FROM dates
