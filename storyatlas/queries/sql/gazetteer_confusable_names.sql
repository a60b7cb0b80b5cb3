SELECT own_name AS name, matches.name AS other_name, lowest_ratio
FROM name_matches AS matches
     JOIN load_gazetteer AS own ON own.name = own_name
     JOIN load_gazetteer AS other ON other.name = matches.name
WHERE edition = 'current' AND first_ratio >= 95 AND own_name != matches.name
  AND span = len(own.words) AND span = len(other.words)
