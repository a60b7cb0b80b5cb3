"""Match English date phrases and resolve them to calendar dates."""

from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, split_part

from storyatlas.functions.arrays import let, prefix_sums
from storyatlas.functions.text import WORD_CHARACTER

MONTHS = "january february march april may june july august september october november december".split()
WEEKDAYS = "monday tuesday wednesday thursday friday saturday sunday".split()
NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve".split()

_MONTH = (
    "(?:" + "|".join([*(f"{name[:3]}(?:{name[3:]})?" for name in MONTHS), "sept"]) + ")"
)
_WEEKDAY = f"(?:{'|'.join(WEEKDAYS)})"
_DAY = "[0-9]{1,2}(?:st|nd|rd|th)?"
_YEAR = "(?:19|20)[0-9]{2}"
_COUNT = f"(?:[0-9]{{1,3}}|{'|'.join(NUMBER_WORDS)})"
_UNIT = "(?:day|week|month|year)"
_ANY_COUNT = f"(?:{_COUNT}|a couple of|a)"
_ANY_UNIT = "(?:day|week|fortnight|month|quarter|year|decade)"


@dataclass(frozen=True)
class DateForm:
    """A date phrase pattern and the expression that resolves it.

    Attributes:
        kind: the label reported for matching phrases.
        pattern: a lower-case regular expression without capturing groups.
        day: Spark SQL that computes the date from the lower-case ``wording`` and the ``publication_date``.
    """

    kind: str
    pattern: str
    day: str


@dataclass(frozen=True)
class DateGrammar:
    """Date forms in match priority order, and every word that can start a matching phrase."""

    forms: tuple[DateForm, ...]
    first_words: tuple[str, ...]

    def only(self, *kinds: str) -> "DateGrammar":
        """Return a grammar restricted to the given kinds of phrase, for example to exclude relative dates."""
        if unknown_kinds := set(kinds) - {form.kind for form in self.forms}:
            raise ValueError(
                f"There are no date phrases of the kinds {sorted(unknown_kinds)}."
            )
        return DateGrammar(
            tuple(form for form in self.forms if form.kind in kinds), self.first_words
        )


def _extract_sql(pattern: str) -> str:
    return f"regexp_extract(wording, '{pattern}', 0)"


def _array_position_sql(value: str, names: list[str]) -> str:
    return f"array_position(array({', '.join(map(repr, names))}), {value})"


def _make_date_sql(year: str, month: str, day: str) -> str:
    """Build SQL that constructs a date, returning null for invalid dates such as February 30."""
    return f"try_cast(concat(lpad({year}, 4, '0'), '-', {month}, '-', {day}) AS date)"


def _shift_date_sql(offset: str) -> str:
    """Build SQL that shifts the publication date by ``offset`` in the phrase's unit. Months and years clamp to month end."""
    return f"""CASE {_extract_sql(_ANY_UNIT)}
        WHEN 'day' THEN date_add(publication_date, {offset})
        WHEN 'week' THEN date_add(publication_date, 7 * {offset})
        WHEN 'fortnight' THEN date_add(publication_date, 14 * {offset})
        WHEN 'month' THEN add_months(publication_date, {offset})
        WHEN 'quarter' THEN add_months(publication_date, 3 * {offset})
        WHEN 'year' THEN add_months(publication_date, 12 * {offset})
        WHEN 'decade' THEN add_months(publication_date, 120 * {offset}) END"""


_year_sql = _extract_sql("[0-9]{4}")
_publication_year_sql = "year(publication_date)"
_month_sql = _array_position_sql(
    _extract_sql("|".join(name[:3] for name in MONTHS)), [name[:3] for name in MONTHS]
)
_day_sql = _extract_sql("(?<![0-9])[0-9]{1,2}(?![0-9])")
_direction_sql = "IF(wording LIKE 'last%', -1, 1)"
_count_sql = f"""int(CASE WHEN wording RLIKE '[0-9]' THEN int({_extract_sql("[0-9]+")}) WHEN wording LIKE '%couple%' THEN 2
    ELSE greatest(1, {_array_position_sql(_extract_sql(f"(?:{'|'.join(NUMBER_WORDS)})(?= )"), NUMBER_WORDS)}) END)"""

_STANDARD_FORMS = (
    DateForm(
        "full",
        f"{_MONTH} {_DAY},? {_YEAR}|{_DAY} {_MONTH},? {_YEAR}",
        _make_date_sql(_year_sql, _month_sql, _day_sql),
    ),
    DateForm("full", f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}", "try_cast(wording AS date)"),
    DateForm(
        "month_year", f"{_MONTH},? {_YEAR}", _make_date_sql(_year_sql, _month_sql, "1")
    ),
    DateForm(
        "month_day",
        f"{_MONTH} {_DAY}|{_DAY} {_MONTH}",
        _make_date_sql(_publication_year_sql, _month_sql, _day_sql),
    ),
    DateForm(
        "weekday",
        _WEEKDAY,
        f"date_sub(publication_date, int(pmod(weekday(publication_date) + 1 - {_array_position_sql('wording', WEEKDAYS)}, 7)))",
    ),
    DateForm(
        "near_day",
        "today|yesterday|tomorrow",
        f"date_add(publication_date, int({_array_position_sql('wording', ['yesterday', 'today', 'tomorrow'])}) - 2)",
    ),
    DateForm(
        "shift", "(?:last|next) (?:week|month|year)", _shift_date_sql(_direction_sql)
    ),
    DateForm("ago", f"{_COUNT} {_UNIT}s? ago", _shift_date_sql(f"-{_count_sql}")),
    DateForm("year", f"in {_YEAR}(?!-)", _make_date_sql(_year_sql, "1", "1")),
)

# Unambiguous date phrases only.
STANDARD_GRAMMAR = DateGrammar(
    _STANDARD_FORMS,
    (
        *MONTHS,
        *WEEKDAYS,
        *NUMBER_WORDS,
        "today",
        "yesterday",
        "tomorrow",
        "last",
        "next",
        "in",
    ),
)


def build_free_grammar(
    day_first: bool = True, fiscal_start_month: int = 7
) -> DateGrammar:
    """Extend the standard grammar with ambiguous phrases resolved by convention. A period resolves to its first day.

    Args:
        day_first: whether to parse ``03/04/2024`` as day/month. Falls back to the other order if the date is invalid.
        fiscal_start_month: the month in which a fiscal year such as ``2023-24`` or ``FY24`` starts.
    """
    first_part, second_part = (f"split(wording, '[/.-]')[{index}]" for index in (0, 1))
    candidate_dates = [
        _make_date_sql(_year_sql, second_part, first_part),
        _make_date_sql(_year_sql, first_part, second_part),
    ]
    resolved_year = f"coalesce(try_cast({_year_sql} AS int), {_publication_year_sql})"
    fiscal_year = f"coalesce(try_cast({_year_sql} AS int), 2000 + int({_extract_sql('[0-9]{2}')}))"
    fiscal_start_year = f"IF(wording RLIKE '[0-9][/-]', {fiscal_year}, {fiscal_year} - {int(fiscal_start_month > 1)})"
    ordinals = ["first", "second", "third", "fourth"]
    quarter = f"coalesce(try_cast({_extract_sql('(?<=q)[1-4]')} AS int), {_array_position_sql(_extract_sql('|'.join(ordinals)), ordinals)})"
    days_ahead = f"int(pmod({_array_position_sql(_extract_sql(_WEEKDAY), WEEKDAYS)} - 1 - weekday(publication_date), 7))"
    no_trailing_number = "(?!,? [0-9])"
    forms = (
        DateForm(
            "numeric",
            "|".join(
                f"[0-9]{{1,2}}{sep}[0-9]{{1,2}}{sep}{_YEAR}"
                for sep in ("/", "[.]", "-")
            ),
            f"coalesce({', '.join(candidate_dates if day_first else reversed(candidate_dates))})",
        ),
        DateForm(
            "numeric",
            f"{_YEAR}/[0-9]{{1,2}}/[0-9]{{1,2}}",
            "try_cast(replace(wording, '/', '-') AS date)",
        ),
        DateForm(
            "fiscal_year",
            f"(?:in|for|during) {_YEAR}[/-](?:19|20)?[0-9]{{2}}(?![/-][0-9])"
            "|(?:fy ?|(?:fiscal|financial) year )(?:19|20)?[0-9]{2}(?:[/-](?:19|20)?[0-9]{2})?",
            _make_date_sql(fiscal_start_year, str(fiscal_start_month), "1"),
        ),
        DateForm(
            "quarter",
            f"q[1-4] {_YEAR}|(?:{'|'.join(ordinals)}) quarter of {_YEAR}",
            _make_date_sql(_year_sql, f"3 * {quarter} - 2", "1"),
        ),
        DateForm(
            "day_of_month",
            f"{_DAY} of {_MONTH}(?:,? {_YEAR})?",
            _make_date_sql(resolved_year, _month_sql, _day_sql),
        ),
        DateForm(
            "part_of_month",
            f"(?:early |mid[ -]|late ){_MONTH}(?:,? {_YEAR}|{no_trailing_number})",
            _make_date_sql(
                resolved_year,
                _month_sql,
                f"elt(int({_array_position_sql('left(wording, 1)', list('eml'))}), 1, 11, 21)",
            ),
        ),
        DateForm(
            "month",
            f"(?:in|on|by|since|until|from|during|this|last|next) (?:{'|'.join(MONTHS)}){no_trailing_number}",
            _make_date_sql(
                f"""{_publication_year_sql} + CASE
                    WHEN wording LIKE 'last%' AND {_month_sql} >= month(publication_date) THEN -1
                    WHEN wording LIKE 'since%' AND {_month_sql} > month(publication_date) THEN -1
                    WHEN wording LIKE 'next%' AND {_month_sql} <= month(publication_date) THEN 1 ELSE 0 END""",
                _month_sql,
                "1",
            ),
        ),
        DateForm(
            "other_weekday",
            f"(?:last|next) {_WEEKDAY}",
            f"date_add(publication_date, IF(wording LIKE 'last%', {days_ahead} - 7, pmod({days_ahead} - 1, 7) + 1))",
        ),
        DateForm(
            "weekend",
            "(?:last|this|next) weekend",
            "date_add(publication_date, 5 - weekday(publication_date) + "
            f"IF(wording LIKE 'this%', 0, 7 * {_direction_sql}))",
        ),
        DateForm(
            "near_day",
            "tonight|last night|this (?:morning|afternoon|evening)",
            "date_sub(publication_date, int(wording = 'last night'))",
        ),
        DateForm(
            "near_day",
            "day before yesterday|day after tomorrow",
            "date_add(publication_date, IF(wording LIKE '%before%', -2, 2))",
        ),
        DateForm(
            "this_period",
            "this (?:week|month|quarter|year)",
            f"trunc(publication_date, {_extract_sql(_ANY_UNIT)})",
        ),
        DateForm(
            "shift",
            "(?:last|next) (?:fortnight|quarter|decade)",
            _shift_date_sql(_direction_sql),
        ),
        DateForm(
            "ago",
            f"{_ANY_COUNT} {_ANY_UNIT}s? (?:ago|back)",
            _shift_date_sql(f"-{_count_sql}"),
        ),
        DateForm(
            "ahead",
            f"in {_ANY_COUNT} {_ANY_UNIT}s?|{_ANY_COUNT} {_ANY_UNIT}s? from now",
            _shift_date_sql(_count_sql),
        ),
        DateForm(
            "year",
            f"(?:since|until|by|during) {_YEAR}(?![/-])",
            _make_date_sql(_year_sql, "1", "1"),
        ),
    )
    first_words = "a by day during early financial fiscal for from late mid on since this tonight until".split()
    abbreviations = [*(f"fy{digit}" for digit in " 0123456789"), "q1", "q2", "q3", "q4"]
    return DateGrammar(
        (*forms, *_STANDARD_FORMS),
        (*first_words, *ordinals, *abbreviations, *STANDARD_GRAMMAR.first_words),
    )


def build_phrase_pattern(grammar: DateGrammar) -> str:
    """Build an ASCII case-insensitive regex that matches date phrases not adjacent to a word character.

    Each match includes the character before the phrase, so the text must be padded with a leading space. A lookahead
    rejects most words by their first three letters, which makes the scan three times as fast.
    """
    prefixes = sorted({f"{word} "[:3] for word in grammar.first_words})
    char_classes = "".join(
        f"[{''.join(sorted(set(chars)))}]" for chars in zip(*prefixes)
    )
    prefix_patterns = (
        f"{initial}(?:{'|'.join(prefix[1:] for prefix in group)})"
        for initial, group in groupby(prefixes, itemgetter(0))
    )
    prefix_lookahead = f"(?=[0-9]|(?={char_classes})(?:{'|'.join(prefix_patterns)}))"
    # Java evaluates lookbehinds on whole code points only if the pattern contains a character above U+FFFF.
    left_boundary = rf"(?<![\p{{L}}\p{{N}}_{chr(0x10000)}])"
    form_patterns = "|".join(form.pattern for form in grammar.forms)
    return rf"(?i)\W{prefix_lookahead}{left_boundary}(?:{form_patterns})(?!{WORD_CHARACTER})"


def parse_date_phrase(grammar: DateGrammar) -> str:
    """Build SQL that parses the lower-case ``wording`` into ``kind`` and ``day`` using the first matching form."""
    when_clauses = (
        f"WHEN wording RLIKE '^(?:{form.pattern})$' THEN named_struct('kind', '{form.kind}', 'day', {form.day})"
        for form in grammar.forms
    )
    return f"CASE {' '.join(when_clauses)} END"


def extract_date_mentions(text: str, grammar: DateGrammar) -> str:
    """Build SQL that extracts ``char_offset, phrase, kind, tag_date`` per date phrase. Null text gives an empty array.

    ``tag_date`` is null for invalid dates, and for relative phrases without a ``publication_date``.
    """
    # A single regex pass wraps phrases in delimiters, so the split alternates between other text and phrases.
    # Each phrase segment includes the preceding character, which cancels out the leading space in its offset.
    padded_text = f"' ' || replace(coalesce({text}, ''), '#', '*')"
    segments = f"split(regexp_replace({padded_text}, r'{build_phrase_pattern(grammar)}', '#$0#'), '#', -1)"
    end_offsets = prefix_sums(
        "transform(slice(pieces, 1, size(pieces) - 2), piece -> length(piece))"
    )
    phrases_with_offsets = """transform(sequence(1, size(pieces) - 1, 2),
        number -> struct(reaches[number - 1] AS char_offset, substring(pieces[number], 2) AS phrase))"""
    phrases = let(
        "pieces",
        segments,
        f"IF(size(pieces) = 1, array(), {let('reaches', end_offsets, phrases_with_offsets)})",
    )
    mention = let(
        "meaning",
        let("wording", "lower(found.phrase)", parse_date_phrase(grammar)),
        """named_struct('char_offset', found.char_offset, 'phrase', found.phrase, 'kind', meaning.kind,
            'tag_date', IF(year(meaning.day) BETWEEN 1 AND 9999, meaning.day, NULL))""",
    )
    return f"transform({phrases}, found -> {mention})"


def parse_iso_date(value: Column | str) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format, returning null if it is malformed or invalid."""
    return regexp_extract(value, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0).try_cast(
        "date"
    )


def parse_folder_date(path: Column | str) -> Column:
    """Parse the name of a file's parent directory as a date, returning null if it is not one."""
    return parse_iso_date(split_part(path, lit("/"), lit(-2)))
