-- Word by word, each candidate's phrase against each name whose first word could reach a ratio of 85.
-- The names themselves are phrases too. The edit distance only rules out pairs that cannot match.
WITH phrases AS (
    SELECT doc, seg, pos, NULL AS own_name,
           list(token) OVER (
               PARTITION BY doc, seg ORDER BY pos
               ROWS BETWEEN CURRENT ROW AND (SELECT coalesce(max(len(words)), 0) FROM place_names) FOLLOWING
           ) AS phrase
    FROM tokens
    WHERE seg >= 0
    QUALIFY is_candidate
    UNION ALL
    SELECT NULL, NULL, NULL, name, words FROM load_gazetteer
), near_starts AS (
    SELECT token, word
    FROM (SELECT DISTINCT phrase[1] AS token FROM phrases)
         JOIN (SELECT DISTINCT words[1] AS word FROM place_names) ON token[1] = word[1]
    WHERE levenshtein(token, word) <= 0.155 * (length(token) + length(word))
        + strlen(token || word) - length(token || word)
), pairs AS (
    SELECT doc, seg, pos, own_name, edition, name, generate_subscripts(words, 1) AS k,
           unnest(phrase[:len(words)]) AS token, unnest(words) AS word
    FROM phrases JOIN near_starts ON phrase[1] = near_starts.token JOIN place_names ON words[1] = near_starts.word
)
SELECT * FROM pairs
WHERE levenshtein(token, word) <= 0.305 * (length(token) + length(word)) + strlen(token || word) - length(token || word)
