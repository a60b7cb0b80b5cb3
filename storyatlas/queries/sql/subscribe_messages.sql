SELECT * EXCLUDE (deliveries) FROM decode_messages
