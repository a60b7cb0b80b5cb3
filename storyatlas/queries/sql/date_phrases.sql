-- Try every form at the start of every word, then scan from the left and skip what overlaps.
WITH RECURSIVE runs AS (
    SELECT doc, section, unnest(parts) AS run, generate_subscripts(parts, 1) AS n
    FROM (SELECT doc, section, regexp_extract_all(section_text, '[\pL\pN_]+|[^\pL\pN_]+') AS parts FROM sections)
), starts AS (
    SELECT doc, section,
           (sum(length(run)) OVER (PARTITION BY doc, section ORDER BY n) - length(run))::INT AS char_offset,
           concat(run, lead(run) OVER w, lead(run, 2) OVER w, lead(run, 3) OVER w, lead(run, 4) OVER w) AS ahead
    FROM runs
    WINDOW w AS (PARTITION BY doc, section ORDER BY n)
), tried AS (
    SELECT doc, section, char_offset, regexp_extract(ahead, replace(replace(replace(
               '(?i)^(?:(?:(<M> <D>,? <Y>|<D> <M>,? <Y>|<Y>-\d\d-\d\d)|(<M>,? <Y>)|(<M> <D>|<D> <M>)'
               || '|((?:mon|tues|wednes|thurs|fri|satur|sun)day)|(today|yesterday|tomorrow)'
               || '|((?:last|next) (?:week|month|year))'
               || '|((?:\d{1,3}|one|two|three|four|five|six|seven|eight|nine|ten|eleven|twelve)'
               || ' (?:day|week|month|year)s? ago))(?:[^\pL\pN_]|$)|(in <Y>)(?:[^\pL\pN_-]|$))',
               '<M>', '(?:january|february|march|april|may|june|july|august|september|october|november|december'
                   || '|jan|feb|mar|apr|jun|jul|aug|sept|sep|oct|nov|dec)'),
               '<D>', '\d\d?(?:st|nd|rd|th)?'),
               '<Y>', '(?:19|20)\d\d'),
               ['full', 'month_year', 'month_day', 'weekday', 'near_day', 'shift', 'ago', 'year']) AS found
    FROM starts
), fitting AS (
    SELECT *, row_number() OVER (PARTITION BY doc, section ORDER BY char_offset) AS n
    FROM (UNPIVOT (SELECT doc, section, char_offset, found.* FROM tried)
          ON COLUMNS(* EXCLUDE (doc, section, char_offset)) INTO NAME kind VALUE phrase)
    WHERE phrase != ''
), scan AS (
    SELECT *, true AS accepted, char_offset + length(phrase) AS free_from FROM fitting WHERE n = 1
    UNION ALL
    SELECT fitting.*, fitting.char_offset >= free_from,
           if(fitting.char_offset >= free_from, fitting.char_offset + length(fitting.phrase), free_from)
    FROM scan JOIN fitting USING (doc, section)
    WHERE fitting.n = scan.n + 1
)
SELECT doc, section, char_offset, phrase, kind FROM scan WHERE accepted
