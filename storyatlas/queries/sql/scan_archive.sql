SELECT source_id AS file_path, record_no, string_split(source_id, '/')[-1][:-5] AS file_section,
       try_cast(regexp_extract(string_split(source_id, '/')[-2], '^\d{4}-\d\d-\d\d$') AS DATE) AS folder_date,
       row_no, header, summary, detail, link, category, coalesce(creation_date, folder_date) AS creation_date, pic_url
FROM csv_records
WHERE origin = 'archive' AND reason IS NULL
