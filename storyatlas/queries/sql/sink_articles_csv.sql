SELECT * EXCLUDE (file_section, folder_date) FROM scan_archive
