SELECT source_id AS file_path, record_no, reason FROM csv_records WHERE origin = 'archive' AND reason IS NOT NULL
