SELECT edition, label, min(name) AS place FROM place_names GROUP BY ALL
