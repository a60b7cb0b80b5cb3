SELECT payload FROM decode_messages WHERE status = 'ok'
