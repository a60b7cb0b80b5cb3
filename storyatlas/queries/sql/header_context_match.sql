SELECT * EXCLUDE (span, points), points = 3 AS boosted FROM place_mentions
