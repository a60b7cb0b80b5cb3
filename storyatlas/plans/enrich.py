"""The main enrichment jobs: find each article's focus location, then the date and topics of the located articles.

The text is scanned twice and shuffled once. The first scan finds the places and shuffles only the matches. The second
joins the text to those places, which drops the articles without one. Dates and terms are then extracted from the
remaining rows, and topics are added without shuffling the text again.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, expr, struct

from storyatlas.execution import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    materialize_columns,
    choose_num_partitions,
    prevent_broadcast,
)
from storyatlas.functions import text
from storyatlas.functions.dates import STANDARD_GRAMMAR, DateGrammar, build_free_grammar
from storyatlas.models.article_topics import with_own_topics
from storyatlas.models.proper_nouns import ProperNounTagger
from storyatlas.models.topics import consensus_topics
from storyatlas.operators import focus_time, places, scraped_csv
from storyatlas.operators.gazetteer import Gazetteer
from storyatlas.operators.lexicon import Lexicon
from storyatlas.operators.skew import materialize_balanced
from storyatlas.operators.terms import Corpus, Vocabulary, with_terms
from storyatlas.plans.ingest import ARCHIVE_QUARANTINE
from storyatlas.sources.buckets import BucketSpec
from storyatlas.sources.store import JSON, Dataset, Store

SECTIONS = ("header", "summary", "details")

_ARTICLES_PER_FILE = 50_000
_READ_COLUMNS = (
    "article_id",
    "publication_date",
    "header",
    "summary",
    "detail",
    "link",
    "category",
    "pic_url",
)


@dataclass(frozen=True)
class CorpusTopics:
    """Topic extraction that weights an article's terms against the rest of the corpus.

    Attributes:
        picker: returns ``article_id, topics`` for a corpus.
        vocabulary: provides the term weights. If omitted, it is fitted on the located articles.
    """

    picker: Callable[[Corpus], DataFrame] = Corpus.keywords
    vocabulary: Vocabulary | None = None

    def add(
        self, located: DataFrame, lexicon: Lexicon, bucket_spec: BucketSpec
    ) -> DataFrame:
        """Replace ``detail`` with ``topics`` in articles that are partitioned by ``bucket_spec``.

        To fit the corpus, the articles are staged in a bucketed table, from which fitting reads only the terms.
        Terms are weighted within their buckets, without a shuffle. If a vocabulary is provided, as for streaming
        micro-batches, the articles are staged in a checkpoint that Spark cleans up. In that case they are shuffled
        again if the topics are too large to broadcast. Keywords that can be computed per row need no join.
        """
        tokenized = with_terms(located, lexicon)
        staged = (
            materialize(tokenized)
            if self.vocabulary
            else bucket_spec.materialize(tokenized)
        )
        (bucket_key,) = ["article_id"] if self.vocabulary else bucket_spec.keys
        article_terms = staged.select(
            *dict.fromkeys(["article_id", bucket_key]), "terms"
        )
        corpus = Corpus(
            article_terms, self.vocabulary or Vocabulary.fit(article_terms), bucket_key
        )
        if (
            self.picker is Corpus.keywords
            and (keywords := corpus.keyword_column()) is not None
        ):
            return staged.withColumn("topics", keywords)
        selected = self.picker(corpus)
        topics = selected.select(
            *(
                name
                for name in selected.columns
                if name in ("article_id", bucket_key, "topics")
            )
        )
        if self.vocabulary:
            joined = staged.join(
                broadcast_if_small(materialize(topics)), "article_id", "left"
            )
        else:
            joined = _join_by_bucket(staged, topics, bucket_spec, "left")
        return joined.withColumn("topics", expr("coalesce(topics, array())"))


@dataclass(frozen=True)
class OwnTopics:
    """Topic extraction that takes the consensus of two models fitted on each article individually."""

    topics: int = 3
    terms: int = 3

    def add(
        self, located: DataFrame, lexicon: Lexicon, bucket_spec: BucketSpec
    ) -> DataFrame:
        """Replace ``detail`` with ``topics``. Rows are processed independently, so ``bucket_spec`` is unused."""
        return with_own_topics(located, lexicon, self.topics, self.terms)


@dataclass(frozen=True)
class EnrichmentConfig:
    """Configuration for article enrichment.

    Attributes:
        focus_rule: ``by_frequency`` or ``by_position``, from :mod:`storyatlas.operators.focus_time`.
        topics: the topic extraction strategy; ``None`` to omit topics.
        match_rules: how places are recognised.
        date_grammar: which date phrases are recognised.
        footer_rule: how the publication line is stripped from the body, one of ``focus_time.FOOTER_RULES``.
        with_tags: whether records include ``tags``, the date mentions of each section.
    """

    focus_rule: focus_time.FocusRule = focus_time.by_frequency
    topics: CorpusTopics | OwnTopics | None = CorpusTopics()
    match_rules: places.MatchRules = places.DEFAULT_RULES
    date_grammar: DateGrammar = STANDARD_GRAMMAR
    footer_rule: focus_time.FooterRule = text.without_footer
    with_tags: bool = False


KEYWORDS = EnrichmentConfig()
CONSENSUS = EnrichmentConfig(
    topics=CorpusTopics(partial(consensus_topics, topics=3, terms=3))
)
BROAD_CONSENSUS = EnrichmentConfig(
    focus_time.by_position, CorpusTopics(partial(consensus_topics, topics=5, terms=5))
)
# Also parses free-form dates, and enriches each article independently of the others.
STANDALONE = EnrichmentConfig(topics=OwnTopics(), date_grammar=build_free_grammar())
PLACE_AND_TIME = EnrichmentConfig(focus_time.by_position, topics=None)


def _join_by_bucket(
    articles: DataFrame,
    annotations: DataFrame,
    bucket_spec: BucketSpec,
    how: str = "inner",
) -> DataFrame:
    """Join annotations on ``article_id`` within buckets. Missing bucket keys are looked up from the articles."""
    if not set(bucket_spec.keys) <= set(annotations.columns):
        annotations = articles.select(*bucket_spec.keys, "article_id").join(
            prevent_broadcast(annotations), "article_id"
        )
    return bucket_spec.join(articles, annotations, how)


def _build_flat_records(
    articles: DataFrame,
    locations: DataFrame,
    lexicon: Lexicon,
    recipe: EnrichmentConfig,
    bucket_spec: BucketSpec,
) -> DataFrame:
    """Build flat records for the articles that appear in ``locations``, partitioned by ``bucket_spec``."""
    projected = articles.select(*dict.fromkeys([*_READ_COLUMNS, *bucket_spec.keys]))
    located = _join_by_bucket(projected, locations, bucket_spec)
    dated = focus_time.dated_articles(
        located, recipe.focus_rule, recipe.date_grammar, recipe.footer_rule
    )
    records = dated.select(
        *located.columns,
        "focus_time",
        recipe.footer_rule("detail").alias("details"),
        *["tags"] * recipe.with_tags,
    )
    return (
        recipe.topics.add(records, lexicon, bucket_spec) if recipe.topics else records
    ).select(
        "article_id",
        "focus_location",
        "focus_time",
        col("publication_date").alias("creation_date"),
        *SECTIONS,
        "link",
        "category",
        col("pic_url").alias("picture"),
        *["tags"] * recipe.with_tags,
        *["topics"] * bool(recipe.topics),
    )


def enrich(
    articles: DataFrame, gazetteer: Gazetteer, recipe: EnrichmentConfig = KEYWORDS
) -> DataFrame:
    """Return one flat record per article with a focus location. Other articles skip date and topic extraction."""
    bucket_spec = BucketSpec(choose_num_partitions(articles), ("article_id",))
    locations = places.find_article_locations(articles, gazetteer, recipe.match_rules)
    return _build_flat_records(
        articles, locations, gazetteer.lexicon, recipe, bucket_spec
    )


def enrich_by_day(
    articles: DataFrame,
    gazetteer: Gazetteer,
    recipe: EnrichmentConfig = KEYWORDS,
    articles_per_piece: int = _ARTICLES_PER_FILE,
) -> DataFrame:
    """Return the records of :func:`enrich`, clustered by publication date. Skewed dates are split by salting.

    Locations and topics are joined within the buckets of the salted date, so a date-partitioned write can reuse
    the single shuffle of the text.
    """
    num_salts = ceil(count("*") / articles_per_piece).alias("pieces")
    skewed_days = (
        articles.groupBy(col("publication_date").alias("day"))
        .agg(num_salts)
        .filter("pieces > 1")
    )
    locations, skewed_days = run_concurrently(
        lambda: places.find_article_locations(articles, gazetteer, recipe.match_rules),
        lambda: broadcast_if_small(materialize(skewed_days)),
    )
    with_salt_counts = articles.select(*_READ_COLUMNS).join(
        skewed_days, expr("publication_date <=> day"), "left"
    )
    salted_key = expr("xxhash64(publication_date, pmod(xxhash64(article_id), pieces))")
    bucket_spec = BucketSpec(
        choose_num_partitions(articles), ("piece",), then_by=("article_id",)
    )
    return _build_flat_records(
        with_salt_counts.withColumn("piece", salted_key),
        locations,
        gazetteer.lexicon,
        recipe,
        bucket_spec,
    )


def nest_sections(records: DataFrame) -> DataFrame:
    """Wrap each section's text in a struct to match the JSON record schema."""
    return records.withColumns(
        {section: expr(f"struct({section} AS text)") for section in SECTIONS}
    )


def flatten(records: DataFrame) -> DataFrame:
    """Replace each section struct with its text. The inverse of :func:`nest_sections`."""
    return records.withColumns(
        {section: col(f"{section}.text") for section in SECTIONS}
    )


def build_tagged_records(
    articles: DataFrame, gazetteer: Gazetteer, recipe: EnrichmentConfig = PLACE_AND_TIME
) -> DataFrame:
    """Build nested records for the located articles, with each section's date phrases as its ``tags``."""
    tag_expr = "named_struct('phrase', tag.phrase, 'char_offset', tag.char_offset, 'tag_date', tag.tag_date)"
    sections = {
        name: expr(
            f"struct({name} AS text, transform(tags[{index}], tag -> {tag_expr}) AS tags)"
        )
        for index, name in enumerate(SECTIONS)
    }
    return (
        enrich(articles, gazetteer, replace(recipe, with_tags=True))
        .withColumns(sections)
        .drop("tags")
    )


def write_records(
    records: DataFrame,
    output: Store,
    extra_datasets: dict[Dataset, DataFrame] | None = None,
) -> DataFrame:
    """Overwrite the output with nested ``records`` as JSON Lines and any extra datasets, then read the records back."""
    dataset = Dataset.like(records, "records", JSON)
    output.replace({dataset: records, **(extra_datasets or {})})
    return output.read(dataset)


def locate_articles(
    articles: DataFrame,
    gazetteer: Gazetteer,
    output: Store,
    rules: places.MatchRules = places.DEFAULT_RULES,
) -> DataFrame:
    """Write ``locations``: the focus location of every article, null where there is none."""
    locations = places.with_focus_location(articles, gazetteer, rules).select(
        "article_id", "focus_location"
    )
    return output.publish(Dataset.like(locations, "locations"), locations)


def locate_by_proper_nouns(
    articles: DataFrame,
    gazetteer: Gazetteer,
    output: Store,
    tagger: ProperNounTagger | None = None,
) -> DataFrame:
    """Write ``locations`` matched from proper nouns. If no tagger is provided, one is fitted on these articles.

    ``lower_case_mentions`` counts the mentions of complete names that matching on capitalisation would miss.
    """
    rules = places.MatchRules(
        tagger=tagger or ProperNounTagger.fit(articles, gazetteer.lexicon)
    )
    matches = places.match_phrases(articles, gazetteer, rules)
    mentions = materialize(
        places.drop_overlaps(matches.select(*places.MATCH_COLUMNS, "spelling"))
    )
    lower_case_counts = (
        mentions.filter(~text.is_capitalised(col("spelling")))
        .transform(gazetteer.places().join, "left_semi", label="label")
        .groupBy("article_id")
        .count()
    )
    locations = (
        articles.select("article_id")
        .join(
            prevent_broadcast(
                places.select_focus_locations(
                    places.score_locations(mentions, gazetteer)
                )
            ),
            "article_id",
            "left",
        )
        .join(prevent_broadcast(lower_case_counts), "article_id", "left")
        .selectExpr(
            "article_id", "focus_location", "coalesce(count, 0) AS lower_case_mentions"
        )
    )
    return output.publish(Dataset.like(locations, "locations"), locations)


def enrich_articles(
    articles: DataFrame,
    gazetteer: Gazetteer,
    output: Store,
    recipe: EnrichmentConfig = BROAD_CONSENSUS,
) -> DataFrame:
    """Write the enriched articles as nested JSON ``records``."""
    return write_records(nest_sections(enrich(articles, gazetteer, recipe)), output)


def enrich_to_table(
    articles: DataFrame,
    gazetteer: Gazetteer,
    output: Store,
    recipe: EnrichmentConfig = KEYWORDS,
) -> DataFrame:
    """Write the enriched articles as the Parquet table ``enriched``, partitioned by publication date."""
    records = enrich_by_day(articles, gazetteer, recipe)
    table = Dataset.like(records, "enriched", partition_by=("creation_date",))
    return output.publish(replace(table, gathered=True), records)


def _parse_archive(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return an archive's articles and rejected records. The archive is parsed once, into a columnar table."""
    records = scraped_csv.parse_archive(archive)
    parsed = materialize_balanced(
        records, "file_path", "record_no", store=materialize_columns
    )
    return scraped_csv.as_articles(
        scraped_csv.good_records(parsed), "file_path"
    ), scraped_csv.bad_records(parsed)


def enrich_archive(
    archive: DataFrame,
    gazetteer: Gazetteer,
    output: Store,
    recipe: EnrichmentConfig = CONSENSUS,
) -> DataFrame:
    """Write the archive's enriched articles as nested JSON ``records``, and rejected records to ``quarantine``."""
    articles, rejected = _parse_archive(archive)
    records = nest_sections(enrich(articles, gazetteer, recipe)).selectExpr(
        "article_id.*", "* EXCEPT (article_id)"
    )
    return write_records(records, output, {ARCHIVE_QUARANTINE: rejected})


def extract_archive(
    archive: DataFrame, gazetteer: Gazetteer, tagger: ProperNounTagger, output: Store
) -> DataFrame:
    """Write tagged JSON ``records`` for the archive's located articles, enriching each one independently.

    Places are matched from proper nouns, dates include free-form phrases, topics are fitted per article, and the
    footer is stripped by position. Rejected records are written to ``quarantine``. Returns a flat row for every
    valid article, with null enrichment columns if it has no location.
    """
    rules = places.MatchRules(tagger=tagger)
    recipe = replace(
        STANDALONE, match_rules=rules, footer_rule=text.without_second_last_line
    )
    key_columns = ["file_path", "record_no"]
    articles, rejected = _parse_archive(archive)
    records = build_tagged_records(articles, gazetteer, recipe).selectExpr(
        "article_id.*", "* EXCEPT (article_id)"
    )
    written = write_records(records, output, {ARCHIVE_QUARANTINE: rejected})
    tag_exprs = ", ".join(
        f"transform({name}.tags, tag -> struct('{name.title()}' AS section, tag.char_offset, tag.phrase, tag.tag_date))"
        for name in SECTIONS
    )
    common_columns = [*key_columns, "link", "creation_date"]
    flat_records = written.selectExpr(
        *common_columns,
        "focus_location",
        "focus_time",
        "details.text AS details",
        f"concat({tag_exprs}) AS tags",
        "topics",
    )
    # The written records already have every output column, so the anti join for the rest shuffles only keys.
    located_ids = written.select(struct(*key_columns).alias("article_id"))
    unlocated = articles.join(
        prevent_broadcast(located_ids), "article_id", "left_anti"
    ).select(*common_columns)
    return flat_records.unionByName(unlocated, allowMissingColumns=True)
