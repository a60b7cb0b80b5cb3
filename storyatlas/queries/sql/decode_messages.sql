WITH messages AS (
    SELECT message_id, sent_at, msg_value, count(*) AS deliveries, try(decode(msg_value)) AS document
    FROM feed_messages
    GROUP BY ALL
)
SELECT message_id, sent_at, deliveries,
       CASE WHEN msg_value IS NULL THEN 'no_value'
            WHEN document IS NULL THEN 'bad_utf8'
            WHEN NOT json_valid(document) THEN 'bad_json'
            WHEN json_type(document) != 'VARCHAR' THEN 'not_string'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN json_extract_string(document, '$') END AS payload
FROM messages
