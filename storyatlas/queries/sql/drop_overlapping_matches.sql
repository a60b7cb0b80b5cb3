SELECT * EXCLUDE (points) FROM place_mentions
