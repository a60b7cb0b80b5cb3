SELECT name, words, label, source_rows FROM place_names WHERE edition = 'current'
