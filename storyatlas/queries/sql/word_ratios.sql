-- Take out the earliest longest common substring, and go on with what lies to its left and to its right.
WITH RECURSIVE stretches(token, word, a, b, matched) AS (
    SELECT DISTINCT token, word, token, word, 0::BIGINT FROM compared_words
    UNION ALL
    SELECT token, word,
           unnest([left(a, instr(a, block) - 1), a[instr(a, block) + length(block):]]),
           unnest([left(b, instr(b, block) - 1), b[instr(b, block) + length(block):]]),
           unnest([length(block), 0])
    FROM (
        SELECT *, list_filter(
                   flatten([[substring(a, i, n) FOR i IN range(1, length(a) - n + 2)]
                            FOR n IN range(length(a), 0, -1)]),
                   lambda part: contains(b, part))[1] AS block
        FROM stretches
        WHERE a != '' AND b != ''
    )
    WHERE block IS NOT NULL
)
SELECT token, word, round_even(200 * sum(matched) / (length(token) + length(word)), 0)::INT AS ratio
FROM stretches
GROUP BY token, word
