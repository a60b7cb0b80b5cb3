-- A line end or comma is a separator where the number of quotes before it is even.
WITH lines AS (
    SELECT origin, source_id, n, line, length(line) - length(replace(line, '"', '')) AS quotes
    FROM csv_texts,
         unnest(regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '[^\n]*\n|[^\n]+'))
             WITH ORDINALITY AS split(line, n)
), grouped_lines AS (
    SELECT *, count(*) FILTER (closes) OVER (PARTITION BY origin, source_id ORDER BY n) - closes::INT AS part
    FROM (SELECT *, sum(quotes) OVER (PARTITION BY origin, source_id ORDER BY n) % 2 = 0 AS closes FROM lines)
), records AS (
    SELECT *, row_number() OVER (PARTITION BY origin, source_id ORDER BY part)::INT - 2 AS record_no
    FROM (
        SELECT origin, source_id, part, sum(quotes) % 2 = 1 AS is_open,
               regexp_replace(string_agg(line, '' ORDER BY n), '\r?\n$', '') AS record
        FROM grouped_lines
        GROUP BY ALL
    )
    WHERE record != ''
), pieces AS (
    SELECT origin, source_id, record_no, is_open, n, piece,
           sum(length(piece) - length(replace(piece, '"', '')))
               OVER (PARTITION BY origin, source_id, record_no ORDER BY n) % 2 = 0 AS closes
    FROM records, unnest(string_split(record, ',')) WITH ORDINALITY AS split(piece, n)
), fields AS (
    SELECT origin, source_id, record_no, is_open, field_no, string_agg(piece, ',' ORDER BY n) AS field
    FROM (
        SELECT *, count(*) FILTER (closes) OVER (PARTITION BY origin, source_id, record_no ORDER BY n) - closes::INT
                      AS field_no
        FROM pieces
    )
    GROUP BY ALL
), cells AS (
    SELECT origin, source_id, record_no, is_open,
           list(nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '') ORDER BY field_no) AS cells
    FROM fields
    GROUP BY ALL
), headings AS (
    SELECT origin, source_id, seen_at, cells AS names,
           CASE WHEN cells IS NULL THEN 'empty_file'
                WHEN NOT list_has_all(cells, ['Header', 'Detail']) THEN 'bad_header' END AS reason
    FROM csv_texts LEFT JOIN (SELECT * FROM cells WHERE record_no = -1) USING (origin, source_id)
)
SELECT origin, source_id, seen_at, record_no,
       CASE WHEN is_open THEN 'open_quote'
            WHEN len(cells) != len(names) THEN 'field_count'
            WHEN NOT regexp_full_match(coalesce(cells[1], ''), '\d{1,9}') THEN 'bad_row_no' END AS reason,
       try_cast(cells[1] AS INT) AS row_no,
       cells[list_position(names, 'Header')] AS header,
       cells[list_position(names, 'Summary')] AS summary,
       cells[list_position(names, 'Detail')] AS detail,
       cells[list_position(names, 'Link')] AS link,
       cells[list_position(names, 'Category')] AS category,
       try_cast(regexp_extract(cells[list_position(names, 'CreationDate')], '^\d{4}-\d\d-\d\d$') AS DATE)
           AS creation_date,
       cells[list_position(names, 'Pic_url')] AS pic_url
FROM cells JOIN headings USING (origin, source_id)
WHERE headings.reason IS NULL AND record_no >= 0
UNION ALL BY NAME
SELECT origin, source_id, seen_at, -1 AS record_no, reason FROM headings WHERE reason IS NOT NULL
