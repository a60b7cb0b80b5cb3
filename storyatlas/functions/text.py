"""Column functions for tokenizing newspaper text and extracting footers and datelines."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    trim,
    when,
)

WORD_CHARACTER = r"[\p{L}\p{N}_]"
WHITE_SPACE = r"\p{IsWhite_Space}"
NOT_WHITE_SPACE = r"\P{IsWhite_Space}"
SOFT_HYPHEN = "\N{SOFT HYPHEN}"

# Zero or more word characters. Most are a-z, and a range matches faster than the Unicode categories.
_REST_OF_WORD = f"[a-z]*{WORD_CHARACTER}*"

# Stop words: the most frequent function words in news text, excluded from topic modeling.
COMMON_WORDS = (
    "a",
    "an",
    "the",
    "and",
    "but",
    "to",
    "of",
    "at",
    "in",
    "on",
    "with",
    "for",
    "by",
    "from",
    "said",
)

# Matches the last non-blank line if it starts with "Published in". The literal precedes the line-start
# lookbehind so the regex engine can use a fast prefix search, unless the pattern opens with a group.
_FOOTER = r"Published in(?<![^\n]Published in)(?:[^\r\n]++|\r(?!\n))*+"
_TRAILING_WHITE_SPACE = rf"{WHITE_SPACE}*+\z"

# Up to 80 characters before the first colon, on one line, with at least one uppercase letter and no lowercase.
_DATELINE = r"\A(?=[^:]{0,79}\p{Lu})([^:\r\n\p{Ll}]{1,80}+):"


def remove_soft_hyphens(text: Column | str) -> Column:
    """Remove soft hyphens, which would otherwise split words during tokenization."""
    return replace(text, lit(SOFT_HYPHEN))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only whitespace."""
    return ~coalesce(rlike(text, lit(NOT_WHITE_SPACE)), lit(False))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, f"{WHITE_SPACE}+", " "))


def segments(text: Column | str) -> Column:
    """Split the text on periods and question marks, keeping empty segments."""
    # Java's split bypasses the regex engine for a single-character delimiter.
    return split(replace(text, lit("?"), lit(".")), r"\.", -1)


def words(text: Column | str) -> Column:
    """Tokenize the text into maximal runs of letters, numbers and underscores, preserving case."""
    return regexp_extract_all(text, lit(f"{WORD_CHARACTER}{_REST_OF_WORD}"), 0)


def is_capitalised(word: Column) -> Column:
    """Return whether the word starts with an uppercase letter in any script."""
    # Fast path: most words start with a-z, and two comparisons are cheaper than a regex match.
    return when((word >= "a") & (word < "{"), False).otherwise(word.rlike(r"^\p{Lu}"))


def topic_words(text: Column | str) -> Column:
    """Lowercase the text, split on whitespace and remove stop words. Punctuation stays attached to tokens."""
    tokens = split(lower(remove_soft_hyphens(text)), f"{WHITE_SPACE}+")
    return F.filter(tokens, lambda token: ~token.isin("", *COMMON_WORDS))


def terms(text: Column | str, common_words: Iterable[str] = COMMON_WORDS) -> Column:
    """Extract the runs of two or more word characters in :func:`topic_words`, without building that array first."""
    lowered = lower(remove_soft_hyphens(text))
    if stop_word_regex := "|".join(
        f"{word}(?<!{NOT_WHITE_SPACE}{word})(?!{NOT_WHITE_SPACE})"
        for word in common_words
    ):
        lowered = regexp_replace(lowered, stop_word_regex, "")
    return regexp_extract_all(
        lowered, lit(f"{WORD_CHARACTER}{WORD_CHARACTER}{_REST_OF_WORD}"), 0
    )


def without_footer(text: Column | str) -> Column:
    """Remove the trailing "Published in" line, if present."""
    return regexp_replace(text, _FOOTER + _TRAILING_WHITE_SPACE, "")


def footer(text: Column | str) -> Column:
    """Return the trailing "Published in" line without its line terminator, or null if absent."""
    return extract_first_group(text, f"({_FOOTER}){_TRAILING_WHITE_SPACE}")


def without_second_last_line(text: Column | str) -> Column:
    """Drop the second-to-last line (the usual footer position) regardless of content. One-line text is unchanged."""
    return regexp_replace(text, r"(?<![^\n])[^\n]*+\n([^\n]*+)\z", "$1")


def dateline(text: Column | str) -> Column:
    """Return the leading uppercase dateline, such as ``NORTH VALE/PORT ELM``, or null if absent."""
    return extract_first_group(remove_soft_hyphens(text), _DATELINE)


def extract_first_group(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of the first match, or null (not an empty string) if nothing matches."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)
