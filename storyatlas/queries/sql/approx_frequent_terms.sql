SELECT token, count(*) AS occurrences, (SELECT count(*) FROM clean_tokens) AS total
FROM clean_tokens
GROUP BY token
HAVING count(*) * 500 >= (SELECT count(*) FROM clean_tokens)
