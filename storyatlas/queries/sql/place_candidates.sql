SELECT * EXCLUDE (is_candidate) FROM clean_tokens WHERE is_candidate
