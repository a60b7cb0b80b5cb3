"""From article text to place mentions and the focus location.

Up to :func:`drop_overlaps` every step is a projection or a join to the gazetteer, so matching runs
where the text is read and a much-mentioned place is no hot key. Only the matches are shuffled, once,
by ``article_id``; scoring and choosing reuse that partitioning. With a gazetteer too large to broadcast
each of those joins shuffles, and deals the rows of a much-mentioned place over many tasks.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from storyatlas.execution import broadcast_if_small, materialize, prevent_broadcast
from storyatlas.functions import similarity, text
from storyatlas.operators.fuzzy_join import fuzzy_join
from storyatlas.operators.gazetteer import Gazetteer
from storyatlas.operators.lexicon import Lexicon
from storyatlas.operators.tokens import (
    CandidateRule,
    extract_candidate_tokens,
    clean_tokens,
    with_lemmatized_neighbours,
    with_neighbours,
)


class Tagger(Protocol):
    """Something that picks the tokens which may start a name by more than their spelling."""

    def tag(
        self, articles: DataFrame, lexicon: Lexicon, by_segment: bool, look_ahead: int
    ) -> DataFrame:
        """The columns of ``clean_tokens``, and any of its own."""


@dataclass(frozen=True)
class MatchRules:
    """How place names are recognised and weighed.

    Attributes:
        first_word_ratio: similarity that a candidate needs to the first word of a name.
        later_word_ratio: similarity that each following token needs to its word of the name.
        echo_points: points for a mention with a neighbouring token that is in the headline.
        plain_points: points for any other mention.
        right_gap: tokens skipped between a mention and the neighbour to its right.
        by_segment: whether full stops and question marks bound a match and its neighbours.
        is_candidate: which spellings may start a name.
        tagger: picks the candidates in place of ``is_candidate``, so that names in lower case are found too.
    """

    first_word_ratio: int = 95
    later_word_ratio: int = 70
    echo_points: int = 3
    plain_points: int = 1
    right_gap: int = 1
    by_segment: bool = True
    is_candidate: CandidateRule = text.is_capitalised
    tagger: Tagger | None = None

    def __post_init__(self) -> None:
        if not (
            1 <= self.first_word_ratio <= 100 and 1 <= self.later_word_ratio <= 100
        ):
            raise ValueError("Similarity thresholds must lie between 1 and 100.")


DEFAULT_RULES = MatchRules()
MATCH_COLUMNS = ("article_id", "seg", "pos", "name", "label", "span", "points")

# A match as a struct that sorts by position, then by longest label, then by smallest name.
_RANKED_MATCH = "struct(seg, pos, -length(label) AS shortness, name, * EXCEPT (article_id, seg, pos, name))"


def _with_header_tokens(articles: DataFrame, lexicon: Lexicon) -> DataFrame:
    return lexicon.with_tokens(
        articles.select("article_id", "header", "detail"), "header", "header"
    )


def extract_place_candidates(
    articles: DataFrame,
    gazetteer: Gazetteer,
    rules: MatchRules = DEFAULT_RULES,
    tokens: DataFrame | None = None,
) -> DataFrame:
    """One row for each token that may start a name, with its neighbours and the ``header``'s tokens.

    Pass ``tokens``, shaped like the result of ``clean_tokens``, to bring your own candidates.
    """
    headed = _with_header_tokens(articles, gazetteer.lexicon)
    look_ahead = gazetteer.most_words + rules.right_gap
    if tokens is not None:
        tokens = with_neighbours(tokens, look_ahead).join(
            prevent_broadcast(headed.drop("detail")), "article_id"
        )
    elif rules.tagger:
        tokens = rules.tagger.tag(
            headed, gazetteer.lexicon, rules.by_segment, look_ahead
        )
    else:
        tokens = clean_tokens(
            headed,
            gazetteer.lexicon,
            by_segment=rules.by_segment,
            is_candidate=rules.is_candidate,
            look_ahead=look_ahead,
        )
    return tokens.filter("is_candidate").drop("is_candidate")


def match_first_words(
    rows: DataFrame, gazetteer: Gazetteer, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Pair each row's ``token`` with the first words of names that it resembles.

    Adds the ``word``, its ``ratio``, its smallest name as ``first_name``, and the ``reach`` of its longest.
    A token too long to resemble any first word is skipped, since cutting it up takes quadratic time.
    """
    threshold = rules.first_word_ratio
    longest_match = similarity.max_candidate_length(
        str(gazetteer.longest_first_word), threshold
    )
    return fuzzy_join(
        rows.filter(f"length(token) <= {longest_match}"),
        gazetteer.first_word_index(threshold),
        threshold,
    )


def _match_name_starts(
    articles: DataFrame,
    gazetteer: Gazetteer,
    rules: MatchRules,
    tokens: DataFrame | None,
) -> DataFrame:
    """The first-word matches of the candidates. Where spelling picks those, only a match's neighbours are cleaned."""
    if tokens is not None or rules.tagger:
        return match_first_words(
            extract_place_candidates(articles, gazetteer, rules, tokens),
            gazetteer,
            rules,
        )
    lexicon = gazetteer.lexicon
    look_ahead = gazetteer.most_words + rules.right_gap
    headed = _with_header_tokens(articles, lexicon)
    candidates = extract_candidate_tokens(
        headed, lexicon, rules.by_segment, rules.is_candidate, look_ahead
    )
    return with_lemmatized_neighbours(
        match_first_words(candidates, gazetteer, rules), lexicon
    )


def match_later_words(
    starts: DataFrame,
    gazetteer: Gazetteer,
    rules: MatchRules = DEFAULT_RULES,
    every_name: bool = False,
) -> DataFrame:
    """Compare the tokens ``after`` each first-word match with the rest of the names that start so.

    Adds ``name``, ``label`` (the words of it that matched) and ``span`` (their number). A miss
    doesn't end the comparison, so a label may be partial or gapped.

    Hundreds of names may share a first word, so the join fetches only those whose letters allow a
    later word to match; where none does, the first word stands alone. Unless ``every_name`` is
    wanted, it also skips names that would only repeat the label of a smaller name.
    """
    threshold = rules.later_word_ratio
    screened = gazetteer.screened_words

    def may_match_at(i: int) -> str:
        letters_allow = similarity.passes_mask_filter(
            f"seen_mask_{i}", f"mask_{i}", f"seen_width_{i} + width_{i}", threshold
        )
        return f"IF({letters_allow}, {similarity.edits_allow(f'after[{i}]', f'later_words[{i}]', threshold)}, false)"

    may_match = " OR ".join([*map(may_match_at, range(screened)), "is_long"])
    hits = f"""filter(coalesce(later_words, array()), (later, i) -> IF(
        {similarity.edits_allow("get(after, i)", "later", threshold)},
        {similarity.ratio("after[i]", "later")} >= {threshold}, false))"""
    return (
        starts.selectExpr(
            "*",
            *similarity.word_signature_columns(
                "after", "reach", screened, prefix="seen_"
            ),
        )
        .transform(
            gazetteer.continuations(every_name).join,
            "left",
            may_match,
            first_word="word",
        )
        .withColumn("hits", expr(hits))
        .selectExpr(
            *starts.columns,
            "IF(size(hits) > 0, name, first_name) AS name",
            "concat_ws(' ', word, hits) AS label",
            "1 + size(hits) AS span",
        )
    )


def match_phrases(
    articles: DataFrame,
    gazetteer: Gazetteer,
    rules: MatchRules = DEFAULT_RULES,
    tokens: DataFrame | None = None,
    every_name: bool = False,
) -> DataFrame:
    """The labels that start at each candidate, with their ``points``. Rivals and overlaps are still there.

    A match earns more points if the token to its left or right is in the headline.
    """
    starts = _match_name_starts(articles, gazetteer, rules, tokens)
    echo = f"array_contains(header, before) OR array_contains(header, get(after, span - 1 + {rules.right_gap}))"
    return match_later_words(starts, gazetteer, rules, every_name).withColumn(
        "points", expr(f"IF({echo}, {rules.echo_points}, {rules.plain_points})")
    )


def find_label_alternatives(
    articles: DataFrame, gazetteer: Gazetteer, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Every distinct label at each candidate, with the number of ``names`` that give it and the smallest of them."""
    bare = "named_struct('label', word, 'span', 1, 'names', array_except(names, longer.name))"
    extended = """transform(
        transform(array_distinct(longer.label), label -> filter(longer, other -> other.label = label)),
        alike -> named_struct('label', alike[0].label, 'span', alike[0].span, 'names', alike.name))"""
    return (
        match_phrases(articles, gazetteer, rules, every_name=True)
        .groupBy("article_id", "seg", "pos", "word")
        .agg(
            expr(
                "collect_list(struct(name, label, span)) FILTER (WHERE span > 1) AS longer"
            )
        )
        .transform(gazetteer.names_by_first_word().join, word="word")
        .selectExpr(
            "article_id", "seg", "pos", f"inline(array_append({extended}, {bare}))"
        )
        .filter("size(names) > 0")
        .selectExpr(
            "* EXCEPT (names)",
            "bigint(size(names)) AS names",
            "array_min(names) AS first_name",
        )
    )


def keep_longest_matches(matches: DataFrame) -> DataFrame:
    """Keep one match for each starting token: the longest label, then the smallest name."""
    return (
        matches.groupBy("article_id", "seg", "pos")
        .agg(expr(f"min({_RANKED_MATCH}) AS best"))
        .select("article_id", "best.*")
        .drop("shortness")
    )


def drop_overlaps(matches: DataFrame) -> DataFrame:
    """Scan each segment from the left, and keep the longest match at each token that is still free.

    Needs ``article_id, seg, pos, name, label, span``; other columns are carried along. A rejected
    match blocks nothing, so this is a fold and not a window. A group is one article's matches, and
    so is bounded by the row that it came from.
    """
    accepted = """aggregate(matches, named_struct('seg', -1, 'free_from', 0, 'verdicts', ''),
        (scan, match) -> IF(match.seg = scan.seg AND match.pos < scan.free_from,
            named_struct('seg', scan.seg, 'free_from', scan.free_from, 'verdicts', scan.verdicts || 'n'),
            named_struct('seg', match.seg, 'free_from', match.pos + match.span, 'verdicts', scan.verdicts || 'y')),
        scan -> array_compact(
            zip_with(matches, split(scan.verdicts, ''), (match, verdict) -> IF(verdict = 'y', match, NULL))))"""
    return (
        matches.groupBy("article_id")
        .agg(expr(f"sort_array(collect_list({_RANKED_MATCH})) AS matches"))
        .selectExpr("article_id", f"inline({accepted})")
        .drop("shortness", "name")
    )


def extract_place_mentions(
    articles: DataFrame,
    gazetteer: Gazetteer,
    rules: MatchRules = DEFAULT_RULES,
    tokens: DataFrame | None = None,
) -> DataFrame:
    """The accepted matches of each body: ``article_id, seg, pos, label, span, points``."""
    return drop_overlaps(
        match_phrases(articles, gazetteer, rules, tokens).select(*MATCH_COLUMNS)
    )


def score_locations(mentions: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Sum each article's mentions by label. ``place`` is null for a label that is no complete name."""
    return (
        mentions.groupBy("article_id", "label")
        .agg(
            expr("count(*) AS mentions"),
            expr("sum(points) AS score"),
            # One number in place of a (seg, pos) struct keeps this a hash aggregation.
            expr("min(shiftleft(bigint(seg), 32) + pos) AS first_at"),
        )
        .transform(gazetteer.places().join, "left", label="label")
        .selectExpr(
            "article_id",
            "label",
            "place",
            "mentions",
            "score",
            "int(shiftright(first_at, 32)) AS first_seg",
            "int(first_at % shiftleft(1L, 32)) AS first_pos",
        )
    )


def select_focus_locations(scores: DataFrame) -> DataFrame:
    """For each article with mentions: ``focus_location``, which may be null, and their number.

    The best-scoring label wins, the earliest on a tie. If it is only part of a name, the
    best-scoring complete name wins instead, the greatest label on a tie.
    """
    leader = "min_by(place, struct(-score, first_seg, first_pos))"
    best_complete = (
        "max_by(place, struct(score, label)) FILTER (WHERE place IS NOT NULL)"
    )
    return scores.groupBy("article_id").agg(
        expr(f"coalesce({leader}, {best_complete}) AS focus_location"),
        expr("sum(mentions) AS mentions"),
    )


def find_article_locations(
    articles: DataFrame,
    gazetteer: Gazetteer,
    rules: MatchRules = DEFAULT_RULES,
    tokens: DataFrame | None = None,
) -> DataFrame:
    """``article_id, focus_location`` for the articles that have one."""
    scores = score_locations(
        extract_place_mentions(articles, gazetteer, rules, tokens), gazetteer
    )
    return (
        select_focus_locations(scores)
        .filter("focus_location IS NOT NULL")
        .drop("mentions")
    )


def with_focus_location(
    articles: DataFrame, gazetteer: Gazetteer, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``focus_location`` to every article; it is null where no known place is named."""
    return articles.join(
        prevent_broadcast(find_article_locations(articles, gazetteer, rules)),
        "article_id",
        "left",
    )


def filter_located_articles(
    articles: DataFrame, gazetteer: Gazetteer, rules: MatchRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the articles that have a ``focus_location``, and add it."""
    return articles.join(
        prevent_broadcast(find_article_locations(articles, gazetteer, rules)),
        "article_id",
    )


def resolve_namesakes(scores: DataFrame, areas: DataFrame) -> DataFrame:
    """For each located article, which of the ``areas`` of its focus location it means.

    The article's other places that lie in only one area are witnesses, and lend their scores to their district
    and province. The area with the most ``district_support`` wins, then that with the most ``province_support``,
    then the smallest.
    """
    scores = materialize(scores)
    areas = broadcast_if_small(materialize(areas))
    witnesses = (
        scores.join(areas, expr("place = name AND size(areas) = 1"))
        .groupBy("article_id")
        .agg(expr("collect_list(struct(place, areas[0] AS area, score)) AS witnesses"))
    )

    def support(condition: str) -> str:
        return f"""aggregate(coalesce(witnesses, array()), 0L,
            (total, witness) -> total + IF(witness.place != focus_location AND {condition}, witness.score, 0))"""

    ranked = f"""transform(areas, area -> struct(-{support("witness.area = area")} AS district_rank,
        -{support("witness.area.province = area.province")} AS province_rank, area))"""
    return (
        select_focus_locations(scores)
        .join(areas, expr("focus_location = name"))
        .join(prevent_broadcast(witnesses), "article_id", "left")
        .selectExpr(
            "article_id",
            "focus_location",
            "bigint(size(areas)) AS areas",
            f"array_min({ranked}) AS best",
        )
        .selectExpr(
            "* EXCEPT (best)",
            "best.area.*",
            "-best.district_rank AS district_support",
            "-best.province_rank AS province_support",
        )
    )
