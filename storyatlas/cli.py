"""Command-line interface for the jobs: ``python -m storyatlas <command> --help``."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from storyatlas.functions.dates import STANDARD_GRAMMAR, build_free_grammar
from storyatlas.models import saved
from storyatlas.models.proper_nouns import ProperNounTagger
from storyatlas.models.solvers import Lda, Nmf
from storyatlas.models.topics import fit_models
from storyatlas.operators import scraped_csv
from storyatlas.operators.focus_time import FOOTER_RULES
from storyatlas.operators.gazetteer import Gazetteer
from storyatlas.operators.lexicon import Lexicon
from storyatlas.operators.places import MatchRules
from storyatlas.operators.terms import Corpus
from storyatlas.plans import classify, enrich, events, ingest, updates
from storyatlas.queries.catalog import all_queries
from storyatlas.session import build_session
from storyatlas.sources import archive
from storyatlas.sources.feed import Topic, open_topic
from storyatlas.sources.selection import DateRange
from storyatlas.sources.store import Dataset, CompactionPolicy, Store
from storyatlas.streaming import aggregates, articles
from storyatlas.streaming.receiver import Receiver

RECIPES = {
    "keywords": enrich.KEYWORDS,
    "consensus": enrich.CONSENSUS,
    "broad-consensus": enrich.BROAD_CONSENSUS,
    "standalone": enrich.STANDALONE,
}
GRAMMARS = {"standard": STANDARD_GRAMMAR, "free": build_free_grammar()}

# Option groups shared by several commands.
_VOCABULARY_OPTIONS = {
    "--stop-words": {
        "help": "Parquet or CSV list with a 'word' column (default: Spark's English list)"
    },
    "--lemmas": {
        "help": "Parquet or CSV list with 'form' and 'lemma' columns (default: none)"
    },
}
_GAZETTEER_OPTIONS = {
    "--gazetteer": {
        "required": True,
        "help": "Parquet or CSV list with a 'locations' column",
    },
    **_VOCABULARY_OPTIONS,
}
_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_ARCHIVE_OPTIONS = {
    "--archive": {"required": True, "help": "folder tree of scraped CSV files"},
    "--since": {
        **_DATE_ARG_KWARGS,
        "help": "take only the dated folders from this day on",
    },
    "--until": {
        **_DATE_ARG_KWARGS,
        "help": "take only the dated folders up to and including this day",
    },
}
_TABLE_OPTIONS = {"--articles": {"required": True, "help": "where the articles are"}}
_TABLE_OR_CSV_OPTIONS = {
    **_TABLE_OPTIONS,
    "--format": {"choices": ["parquet", "csv"], "default": "parquet"},
}
_OUTPUT_OPTIONS = {
    "--output": {"required": True, "help": "folder for the job's output"}
}
_TOPIC_OPTIONS = {
    "--topic": {
        "required": True,
        "help": "kafka://servers/name, or a folder that stands in for a topic",
    }
}
_TAGGER_OPTIONS = {
    "--tagger": {
        "help": "output of fit-tagger, to start places at proper nouns (default: at capitals)"
    }
}
_EXTRACTION_OPTIONS = {
    **_TAGGER_OPTIONS,
    "--dates": {
        "choices": list(GRAMMARS),
        "help": "which date phrases count (default: as the recipe has it)",
    },
    "--footer": {
        "choices": list(FOOTER_RULES),
        "default": "wording",
        "help": "how the publication line is found",
    },
}
_RECIPE_OPTIONS = {
    "--recipe": {
        "choices": list(RECIPES),
        "default": "consensus",
        "help": "how dates and topics are chosen",
    },
    **_EXTRACTION_OPTIONS,
}
_STREAM_OPTIONS = {
    **_TOPIC_OPTIONS,
    **_OUTPUT_OPTIONS,
    "--interval": {
        "help": "keep running, with this pause between batches (default: catch up and stop)"
    },
    "--redelivery-horizon": {
        "help": "how long to remember message ids, such as '7 days' (default: for ever)"
    },
    "--gather-bytes": {
        "type": int,
        "default": CompactionPolicy.most_bytes,
        "help": "how much of earlier batches may be rewritten as one folder; 0 keeps a folder for each batch",
    },
}


@dataclass(frozen=True)
class CommandContext:
    """Lazily loaded resources specified by a command's options."""

    spark: SparkSession
    options: argparse.Namespace

    @cached_property
    def lexicon(self) -> Lexicon:
        return archive.read_lexicon(
            self.spark, self.options.stop_words, self.options.lemmas
        )

    @cached_property
    def gazetteer(self) -> Gazetteer:
        return archive.read_gazetteer(self.spark, self.options.gazetteer, self.lexicon)

    @cached_property
    def tagger(self) -> ProperNounTagger | None:
        return self.options.tagger and ProperNounTagger.load(
            Store(self.spark, self.options.tagger)
        )

    def recipe(self, base_config: enrich.EnrichmentConfig) -> enrich.EnrichmentConfig:
        """Return a copy of ``base_config`` with the command-line overrides applied."""
        return replace(
            base_config,
            match_rules=MatchRules(tagger=self.tagger),
            date_grammar=GRAMMARS.get(self.options.dates, base_config.date_grammar),
            footer_rule=FOOTER_RULES[self.options.footer],
        )

    @cached_property
    def days(self) -> DateRange | None:
        since = self.options.since
        until = self.options.until
        return (
            DateRange(since or date.min, until or date.max) if since or until else None
        )

    @cached_property
    def files(self) -> archive.ListedArchive:
        return archive.ListedArchive.at(
            self.spark, self.options.archive, days=self.days
        )

    @cached_property
    def file_parts(self) -> DataFrame:
        return self.files.parts()

    @cached_property
    def articles(self) -> DataFrame:
        return archive.read_articles(
            self.spark,
            self.options.articles,
            getattr(self.options, "format", "parquet"),
        )

    @cached_property
    def store(self) -> Store:
        return Store(self.spark, self.options.output)

    @cached_property
    def topic(self) -> Topic:
        return open_topic(self.options.topic)

    @cached_property
    def receiver(self) -> Receiver:
        options = self.options
        compaction = CompactionPolicy(most_bytes=self.options.gather_bytes)
        return Receiver(
            self.spark,
            self.topic,
            options.output,
            options.interval,
            options.redelivery_horizon,
            compaction,
        )


@dataclass(frozen=True)
class Command:
    """A CLI subcommand: the job to run and the options it accepts."""

    summary: str
    options: dict[str, dict]
    run: Callable[[CommandContext], DataFrame | None]
    details: str | None = None


def _upsert(c: CommandContext) -> DataFrame:
    updates.build_link_store(c.articles, c.gazetteer, c.store)
    return updates.merge_archive(c.files, c.gazetteer, c.store)


def _relocate(c: CommandContext) -> DataFrame:
    job = updates.relocate if c.store.next_number() else updates.build_location_table
    return job(c.articles, c.gazetteer, c.store)


def _publish_archive(c: CommandContext) -> DataFrame:
    if c.options.part_bytes is None:
        files_df = archive.read_archive(c.spark, c.options.archive, c.days)
    else:
        files_df = archive.read_archive_in_parts(
            c.spark, c.options.archive, c.options.part_bytes, c.days
        )
    return ingest.publish_archive(files_df, c.topic)


def _publish_rows(c: CommandContext) -> DataFrame:
    overrides = {
        "records": c.options.rows_per_message,
        "bytes": c.options.bytes_per_message,
    }
    overrides = {name: limit for name, limit in overrides.items() if limit is not None}
    limits = scraped_csv.MessageLimits(**overrides) if overrides else None
    return ingest.publish_payloads(
        scraped_csv.rows_to_payloads(c.articles, limits), c.topic
    )


def _fit_tagger(c: CommandContext) -> DataFrame:
    tagger = ProperNounTagger.fit(c.articles, c.lexicon)
    tagger.save(c.store)
    return tagger.shifts


def _locate(c: CommandContext) -> DataFrame:
    if c.options.proper_nouns or c.tagger:
        return enrich.locate_by_proper_nouns(c.articles, c.gazetteer, c.store, c.tagger)
    return enrich.locate_articles(c.articles, c.gazetteer, c.store)


def _print_store_folders(c: CommandContext) -> None:
    for folder in (
        c.store.superseded_folders()
        if c.options.superseded
        else c.store.current_folders()
    ):
        print(folder)


def _fit_topics(c: CommandContext) -> DataFrame:
    corpus = Corpus.fit(c.articles, c.lexicon)
    _, (model,) = fit_models(
        corpus, {"lda": Lda, "nmf": Nmf}[c.options.model](c.options.topics)
    )
    saved.save_topic_model(c.store, model, corpus.vocabulary)
    return model.heaviest_terms(5)


def _stream_enrich(c: CommandContext) -> DataFrame:
    base_config = (
        articles.keyword_recipe(c.receiver, c.lexicon, c.articles)
        if c.options.articles
        else enrich.STANDALONE
    )
    return articles.enrich_articles(c.receiver, c.gazetteer, c.recipe(base_config))


def _query(c: CommandContext) -> DataFrame:
    result_df = all_queries()[c.options.name](c.spark, c.options.tables)
    return c.store.publish(Dataset.like(result_df, c.options.name), result_df)


COMMANDS = {
    "enrich-archive": Command(
        "enrich a tree of scraped CSV files and write nested JSON records",
        {
            **_ARCHIVE_OPTIONS,
            **_GAZETTEER_OPTIONS,
            **_RECIPE_OPTIONS,
            **_OUTPUT_OPTIONS,
        },
        lambda c: enrich.enrich_archive(
            c.file_parts, c.gazetteer, c.store, c.recipe(RECIPES[c.options.recipe])
        ),
    ),
    "extract-archive": Command(
        "write a tagged JSON record for each located article of a tree, from that article alone",
        {
            **_ARCHIVE_OPTIONS,
            **_GAZETTEER_OPTIONS,
            "--tagger": {"required": True, "help": "output of fit-tagger"},
            **_OUTPUT_OPTIONS,
        },
        lambda c: enrich.extract_archive(c.file_parts, c.gazetteer, c.tagger, c.store),
    ),
    "enrich": Command(
        "enrich articles and write nested JSON records",
        {
            **_TABLE_OR_CSV_OPTIONS,
            **_GAZETTEER_OPTIONS,
            **_RECIPE_OPTIONS,
            **_OUTPUT_OPTIONS,
        },
        lambda c: enrich.enrich_articles(
            c.articles, c.gazetteer, c.store, c.recipe(RECIPES[c.options.recipe])
        ),
    ),
    "enrich-table": Command(
        "enrich articles with keywords and write a table split by publication date",
        {
            **_TABLE_OR_CSV_OPTIONS,
            **_GAZETTEER_OPTIONS,
            **_EXTRACTION_OPTIONS,
            **_OUTPUT_OPTIONS,
        },
        lambda c: enrich.enrich_to_table(
            c.articles, c.gazetteer, c.store, c.recipe(enrich.KEYWORDS)
        ),
    ),
    "locate": Command(
        "write the focus location of every article",
        {
            **_TABLE_OR_CSV_OPTIONS,
            **_GAZETTEER_OPTIONS,
            **_TAGGER_OPTIONS,
            "--proper-nouns": {
                "action": "store_true",
                "help": "use a tagger fitted on these articles",
            },
            **_OUTPUT_OPTIONS,
        },
        _locate,
    ),
    "events": Command(
        "list the sentences that tie a place to a day",
        {
            **_TABLE_OR_CSV_OPTIONS,
            **_GAZETTEER_OPTIONS,
            **_TAGGER_OPTIONS,
            **_OUTPUT_OPTIONS,
        },
        lambda c: events.write_events(
            c.articles, c.gazetteer, c.store, MatchRules(tagger=c.tagger)
        ),
    ),
    "fit-tagger": Command(
        "fit and save a proper noun tagger",
        {**_TABLE_OR_CSV_OPTIONS, **_VOCABULARY_OPTIONS, **_OUTPUT_OPTIONS},
        _fit_tagger,
    ),
    "current": Command(
        "print the folders that make up a job's output, for other readers",
        {
            **_OUTPUT_OPTIONS,
            "--superseded": {
                "action": "store_true",
                "help": "print those that are no longer in use instead",
            },
        },
        _print_store_folders,
    ),
    "scan": Command(
        "load the archive into one typed table",
        {**_ARCHIVE_OPTIONS, **_OUTPUT_OPTIONS},
        lambda c: ingest.scan_archive(c.file_parts, c.store),
    ),
    "quarantine": Command(
        "list the archive's unreadable files and records",
        {**_ARCHIVE_OPTIONS, **_OUTPUT_OPTIONS},
        lambda c: ingest.quarantine_archive(c.file_parts, c.store),
    ),
    "manifest": Command(
        "list every file of the archive with its checksum, layout and record counts",
        {**_ARCHIVE_OPTIONS, **_OUTPUT_OPTIONS},
        lambda c: ingest.write_manifest(c.options.archive, c.store, c.days),
    ),
    "validate": Command(
        "split stored articles into accepted and quarantined",
        {**_TABLE_OPTIONS, **_OUTPUT_OPTIONS},
        lambda c: ingest.validate_articles(c.articles, c.store),
    ),
    "export": Command(
        "write stored articles as a dated tree of CSV files",
        {**_TABLE_OPTIONS, **_OUTPUT_OPTIONS},
        lambda c: ingest.export_articles(c.articles, c.store),
    ),
    "enrich-new-files": Command(
        "enrich the archive files that earlier runs have not finished",
        {**_ARCHIVE_OPTIONS, **_GAZETTEER_OPTIONS, **_OUTPUT_OPTIONS},
        lambda c: updates.enrich_new_files(c.files, c.gazetteer, c.store),
    ),
    "upsert": Command(
        "merge the archive into a table of the latest version of each link",
        {**_TABLE_OPTIONS, **_ARCHIVE_OPTIONS, **_GAZETTEER_OPTIONS, **_OUTPUT_OPTIONS},
        _upsert,
    ),
    "relocate": Command(
        "build a location table, or update it for a new gazetteer",
        {**_TABLE_OPTIONS, **_GAZETTEER_OPTIONS, **_OUTPUT_OPTIONS},
        _relocate,
    ),
    "fit-topics": Command(
        "fit and save a topic model",
        {
            **_TABLE_OR_CSV_OPTIONS,
            **_VOCABULARY_OPTIONS,
            **_OUTPUT_OPTIONS,
            "--model": {"choices": ["lda", "nmf"], "default": "nmf"},
            "--topics": {"type": int, "default": 5},
        },
        _fit_topics,
    ),
    "classify": Command(
        "learn and predict newspaper sections",
        {**_TABLE_OPTIONS, **_VOCABULARY_OPTIONS, **_OUTPUT_OPTIONS},
        lambda c: classify.classify_categories(c.articles, c.lexicon, c.store),
    ),
    "publish-archive": Command(
        "send each CSV file to the feed",
        {
            **_ARCHIVE_OPTIONS,
            **_TOPIC_OPTIONS,
            "--part-bytes": {
                "type": int,
                "help": "cut files between records, into payloads of about so many bytes",
            },
        },
        _publish_archive,
    ),
    "publish-rows": Command(
        "send stored articles to the feed, one payload for each source file",
        {
            **_TABLE_OPTIONS,
            **_TOPIC_OPTIONS,
            "--rows-per-message": {
                "type": int,
                "help": "split files into payloads of at most so many records",
            },
            "--bytes-per-message": {
                "type": int,
                "help": "split files into messages of at most so many bytes",
            },
        },
        _publish_rows,
    ),
    "stream-land": Command(
        "land the feed's articles as CSV",
        _STREAM_OPTIONS,
        lambda c: articles.land_articles(c.receiver),
    ),
    "stream-locate": Command(
        "locate articles as they arrive",
        {**_STREAM_OPTIONS, **_GAZETTEER_OPTIONS},
        lambda c: articles.locate_articles(c.receiver, c.gazetteer),
    ),
    "stream-enrich": Command(
        "enrich articles as they arrive",
        {
            **_STREAM_OPTIONS,
            **_GAZETTEER_OPTIONS,
            **_EXTRACTION_OPTIONS,
            "--articles": {
                "help": "stored articles to weigh keywords by (default: standalone)"
            },
        },
        _stream_enrich,
    ),
    "stream-topics": Command(
        "assign arriving articles to topics of the stored articles",
        {**_STREAM_OPTIONS, **_TABLE_OR_CSV_OPTIONS, **_VOCABULARY_OPTIONS},
        lambda c: articles.score_topics(c.receiver, c.lexicon, c.articles),
    ),
    "stream-counts": Command(
        "count articles for each place in sliding windows",
        {**_STREAM_OPTIONS, **_GAZETTEER_OPTIONS},
        lambda c: aggregates.count_place_windows(c.receiver, c.gazetteer),
    ),
    "stream-latest": Command(
        "keep the latest version of each link",
        {**_STREAM_OPTIONS, **_GAZETTEER_OPTIONS},
        lambda c: aggregates.upsert_latest_by_link(c.receiver, c.gazetteer),
    ),
    "stream-episodes": Command(
        "group each place's articles into episodes",
        {**_STREAM_OPTIONS, **_GAZETTEER_OPTIONS},
        lambda c: aggregates.sessionize_place_episodes(c.receiver, c.gazetteer),
    ),
    "stream-vocabulary": Command(
        "keep document frequencies current",
        {**_STREAM_OPTIONS, **_VOCABULARY_OPTIONS},
        lambda c: aggregates.term_vocabulary(c.receiver, c.lexicon),
    ),
    "stream-health": Command(
        "keep daily figures on the feed",
        _STREAM_OPTIONS,
        lambda c: aggregates.track_feed_health(c.receiver),
    ),
    "query": Command(
        "run a ready-made query over a folder of Parquet tables and write its result",
        {
            "name": {
                "choices": list(all_queries()),
                "metavar": "name",
                "help": "one of the queries below",
            },
            "--tables": {
                "required": True,
                "help": "folder that holds <table>.parquet for each table",
            },
            **_OUTPUT_OPTIONS,
        },
        _query,
        "\n".join(
            f"{name}\n    {query.__doc__}" for name, query in all_queries().items()
        ),
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = argparse.ArgumentParser(
        prog="storyatlas",
        description="Find where, when and what news stories are about.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=command.summary,
            description=command.summary,
            epilog=command.details,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for flag, kwargs in command.options.items():
            subparser.add_argument(flag, **kwargs)
        subparser.add_argument(
            "--show",
            type=int,
            default=0,
            metavar="ROWS",
            help="print some rows of the result",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is provided."""
    options = build_parser().parse_args(argv)
    result_df = COMMANDS[options.command].run(
        CommandContext(spark or build_session(f"storyatlas {options.command}"), options)
    )
    if options.show and result_df is not None:
        result_df.show(options.show, truncate=60)
