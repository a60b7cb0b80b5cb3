-- Every CSV text, whether a file of the archive or the payload of a message.
SELECT 'archive' AS origin, file_path AS source_id, modified_at AS seen_at, file_text AS content
FROM archive_files
WHERE ends_with(file_path, '.csv')
UNION ALL
SELECT 'feed', message_id::VARCHAR, sent_at, payload FROM decode_messages WHERE status = 'ok'
