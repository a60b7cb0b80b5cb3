WITH parts AS (
    SELECT * EXCLUDE (section_text), creation_date AS base,
           lower(phrase) AS wording, string_split(wording, ' ') AS words,
           try_cast(regexp_extract(wording, '\d{4}') AS INT) AS y,
           month(try_strptime(regexp_extract(wording, '\b[a-z]{3}'), '%b')) AS m,
           try_cast(regexp_extract(wording, '\b(\d\d?)(?:\D|$)', 1) AS INT) AS d,
           CASE words[1] WHEN 'last' THEN -1 WHEN 'next' THEN 1 ELSE -coalesce(try_cast(words[1] AS INT), list_position(
               ['one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine', 'ten', 'eleven', 'twelve'],
               words[1])) END AS steps
    FROM date_phrases JOIN sections USING (doc, section)
)
SELECT doc, article_id, base, section, section_order, section_weight, char_offset, phrase, kind,
       CASE kind
           WHEN 'full' THEN if(m IS NULL, try_cast(wording AS DATE), try(make_date(y, m, d)))
           WHEN 'month_year' THEN make_date(y, m, 1)
           WHEN 'month_day' THEN try(make_date(year(base), m, d))
           WHEN 'year' THEN make_date(y, 1, 1)
           WHEN 'weekday' THEN [base - n::INT FOR n IN range(7) IF lower(dayname(base - n::INT)) = wording][1]
           WHEN 'near_day' THEN base + (list_position(['yesterday', 'today', 'tomorrow'], wording) - 2)
           ELSE (base + steps * ('1 ' || words[2])::INTERVAL)::DATE
       END AS tag_date
FROM parts
WHERE year(tag_date) BETWEEN 1 AND 9999
