-- The mentions in all articles, for each edition of the gazetteer and each first-word threshold.
WITH RECURSIVE longest AS (
    SELECT edition, threshold, doc, seg, pos, label, span,
           dense_rank() OVER (PARTITION BY edition, threshold, doc, seg ORDER BY pos) AS n
    FROM name_matches JOIN (VALUES (85), (90), (95), (100)) AS levels(threshold) ON first_ratio >= threshold
    WHERE doc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY edition, threshold, doc, seg, pos ORDER BY length(label) DESC, name) = 1
), scan AS (
    SELECT *, true AS accepted, pos + span AS free_from FROM longest WHERE n = 1
    UNION ALL
    SELECT longest.*, longest.pos >= free_from, if(longest.pos >= free_from, longest.pos + longest.span, free_from)
    FROM scan JOIN longest USING (edition, threshold, doc, seg)
    WHERE longest.n = scan.n + 1
), echoes AS (
    SELECT doc, seg, pos FROM tokens SEMI JOIN (SELECT doc, token FROM tokens WHERE seg < 0) USING (doc, token)
)
SELECT scan.* EXCLUDE (n, accepted, free_from), if(coalesce(on_left.pos, on_right.pos) IS NULL, 1, 3) AS points
FROM scan
     LEFT JOIN echoes AS on_left ON (on_left.doc, on_left.seg, on_left.pos) = (scan.doc, scan.seg, scan.pos - 1)
     LEFT JOIN echoes AS on_right
         ON (on_right.doc, on_right.seg, on_right.pos) = (scan.doc, scan.seg, scan.pos + span + 1)
WHERE accepted
