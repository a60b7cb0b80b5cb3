-- What each name makes of each phrase.
SELECT doc, seg, pos, own_name, edition, name,
       max(ratio) FILTER (k = 1) AS first_ratio, min(ratio) AS lowest_ratio,
       string_agg(word, ' ' ORDER BY k) AS label, count(*)::INT AS span
FROM compared_words JOIN word_ratios USING (token, word)
WHERE ratio >= 70
GROUP BY ALL
