"""Access to the query input tables in a data folder."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from storyatlas.execution import (
    run_concurrently,
    materialize,
    new_scratch_dir,
    prevent_broadcast,
)
from storyatlas.operators import focus_time, places
from storyatlas.operators.gazetteer import Gazetteer
from storyatlas.operators.lexicon import Lexicon, load_lexicon
from storyatlas.operators.terms import Corpus
from storyatlas.operators.validation import with_publication_date
from storyatlas.sources import tables
from storyatlas.sources.feed import FolderTopic
from storyatlas.sources.store import Store
from storyatlas.streaming.receiver import Receiver

T = TypeVar("T")


@dataclass(frozen=True)
class Inputs:
    """Lazily loaded input tables, each stored as ``<table>.parquet`` in a data folder."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def table(self, name: str, schema: str) -> DataFrame:
        return tables.read_table(self.spark, self.path(name), schema)

    @cached_property
    def articles(self) -> DataFrame:
        """The stored articles, with their ``publication_date``."""
        raw_articles = tables.read_text_table(
            self.spark, self.path("articles"), tables.ARTICLES_SCHEMA, "article_id"
        )
        return with_publication_date(raw_articles)

    @cached_property
    def archive(self) -> DataFrame:
        return tables.read_text_table(
            self.spark,
            self.path("archive_files"),
            tables.ARCHIVE_FILES_SCHEMA,
            "file_path",
        )

    @cached_property
    def deliveries(self) -> DataFrame:
        return self.table("feed_messages", tables.FEED_MESSAGES_SCHEMA)

    @cached_property
    def stop_words(self) -> Lexicon:
        """A lexicon with stop words only, since term weighting does not need lemmas."""
        return load_lexicon(self.table("stop_words", tables.STOP_WORDS_SCHEMA))

    @cached_property
    def lexicon(self) -> Lexicon:
        return load_lexicon(
            self.table("stop_words", tables.STOP_WORDS_SCHEMA),
            self.table("lemmas", tables.LEMMAS_SCHEMA),
        )

    @cached_property
    def gazetteer(self) -> Gazetteer:
        return Gazetteer.load(
            self.table("gazetteer", tables.GAZETTEER_SCHEMA), self.lexicon
        )

    @cached_property
    def corpus(self) -> Corpus:
        return Corpus.fit(self.articles, self.stop_words)

    def scores(self) -> DataFrame:
        return places.score_locations(
            places.extract_place_mentions(self.articles, self.gazetteer), self.gazetteer
        )

    def locations(self) -> DataFrame:
        return places.find_article_locations(self.articles, self.gazetteer)

    def located(self) -> DataFrame:
        return places.filter_located_articles(self.articles, self.gazetteer)

    def with_focus_time(self, located_articles: DataFrame) -> DataFrame:
        return focus_time.with_focus_time(
            located_articles, focus_time.compute_focus_times(self.articles)
        )

    def located_beside(self, task: Callable[[], T]) -> tuple[DataFrame, T]:
        """Compute article locations concurrently with ``task`` and return the located articles and the task result."""
        locations, task_result = run_concurrently(
            lambda: materialize(self.locations()), task
        )
        return (
            self.articles.join(prevent_broadcast(locations), "article_id"),
            task_result,
        )

    def new_store(self) -> Store:
        return Store(self.spark, new_scratch_dir(self.spark))

    def new_topic(self) -> FolderTopic:
        """Create an empty topic. It has no redeliveries because publishing never repeats a message ID."""
        return FolderTopic(new_scratch_dir(self.spark), redelivers=False)

    def new_receiver(self, topic: FolderTopic | None = None) -> Receiver:
        """Create a receiver that reads from the beginning of ``topic``, which defaults to the recorded feed."""
        return Receiver(
            self.spark,
            topic or FolderTopic(self.path("feed_messages")),
            new_scratch_dir(self.spark),
        )
