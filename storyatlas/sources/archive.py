"""Readers for the scraped CSV archive and other file-based job inputs."""

import re
from dataclasses import dataclass

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from storyatlas.operators import scraped_csv
from storyatlas.operators.gazetteer import Gazetteer
from storyatlas.operators.lexicon import Lexicon, load_lexicon
from storyatlas.operators.skew import materialize_balanced
from storyatlas.operators.validation import with_publication_date
from storyatlas.sources import tables
from storyatlas.sources.csv_parts import SplitSpec
from storyatlas.sources.file_tree import Tree
from storyatlas.sources.selection import DateRange

PART_BYTES = 16 * 1024 * 1024


@dataclass(frozen=True)
class ListedArchive:
    """A CSV file listing, for jobs that read only a subset. Files larger than ``part_bytes`` are read in parts."""

    tree: Tree
    part_bytes: int = PART_BYTES

    def __post_init__(self) -> None:
        if self.part_bytes < 1:
            raise ValueError("A part needs at least one byte.")

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        path: str,
        part_bytes: int = PART_BYTES,
        days: DateRange | None = None,
    ) -> "ListedArchive":
        """List the files that :func:`read_archive` would read."""
        return cls(Tree.at(spark, path, scraped_csv.SUFFIX, days), part_bytes)

    def listing(self) -> DataFrame:
        """Return ``file_path, modified_at`` for every file."""
        return self.tree.listing()

    def parts(self, selected_files: DataFrame | None = None) -> DataFrame:
        """Return the rows of :func:`read_archive_in_parts`, optionally only for the selected ``file_path`` values."""
        tree = self.tree if selected_files is None else self.tree.only(selected_files)
        return _decode_content(
            tree.read(SplitSpec(self.part_bytes, scraped_csv.REQUIRED_HEADERS))
        )


def read_archive(
    spark: SparkSession, path: str, days: DateRange | None = None
) -> DataFrame:
    """Read each CSV file under a directory as one row: relative ``file_path``, ``modified_at`` and ``file_text``.

    Includes empty files and names that start with ``_`` or ``.``. If ``path`` is a single file, its ``file_path``
    starts with its parent directory. With ``days``, only the date directories in that range are listed and read,
    and files outside any date directory are excluded.
    """
    return _decode_content(Tree.at(spark, path, scraped_csv.SUFFIX, days).read())


def read_archive_in_parts(
    spark: SparkSession,
    path: str,
    part_bytes: int = PART_BYTES,
    days: DateRange | None = None,
) -> DataFrame:
    """Like :func:`read_archive`, but split large files into rows that each have the header and a ``first_record``.

    ``scraped_csv.parse_archive`` returns the same records for both readers, but this one supports files of any size.
    """
    return ListedArchive.at(spark, path, part_bytes, days).parts()


def _decode_content(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "content", scraped_csv.file_text("content")
    ).withColumnRenamed("content", "file_text")


def read_articles(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read articles with their ``publication_date`` from a ``parquet`` table or from scraped ``csv`` files.

    A scraped article's id is ``<file path>#<record number>``.
    """
    if file_format == "parquet":
        return with_publication_date(
            tables.read_text_table(spark, path, tables.ARTICLES_SCHEMA, "article_id")
        )
    if file_format != "csv":
        raise ValueError(
            f"Articles can be read as parquet or csv, not as {file_format}."
        )
    records = scraped_csv.good_records(
        scraped_csv.parse_archive(read_archive_in_parts(spark, path))
    )
    return materialize_balanced(records, "file_path", "record_no").selectExpr(
        "*",
        "file_path || '#' || record_no AS article_id",
        "creation_date AS publication_date",
    )


def read_lexicon(
    spark: SparkSession,
    stop_words_path: str | None = None,
    lemmas_path: str | None = None,
) -> Lexicon:
    """Load word lists from Parquet or CSV with a header. Defaults to Spark's English stop words and no lemmas."""
    if stop_words_path is None:
        default_stop_words = StopWordsRemover.loadDefaultStopWords("english")
        stop_words_df = spark.createDataFrame(
            [(word,) for word in default_stop_words], tables.STOP_WORDS_SCHEMA
        )
    else:
        stop_words_df = _read_lookup_table(
            spark, stop_words_path, tables.STOP_WORDS_SCHEMA
        )
    return load_lexicon(
        stop_words_df,
        (
            None
            if lemmas_path is None
            else _read_lookup_table(spark, lemmas_path, tables.LEMMAS_SCHEMA)
        ),
    )


def read_gazetteer(spark: SparkSession, path: str, lexicon: Lexicon) -> Gazetteer:
    """Load and clean a list of places from Parquet, or from a CSV file with a ``Locations`` column."""
    return Gazetteer.load(
        _read_lookup_table(spark, path, tables.GAZETTEER_SCHEMA), lexicon
    )


def _read_lookup_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet or CSV lookup table. CSV columns are strings, with header names normalized to snake case."""
    if not path.endswith(".csv"):
        return tables.read_table(spark, path, schema)
    df = spark.read.csv(
        path, header=True, multiLine=True, escape='"', inferSchema=False
    )
    return df.toDF(*(re.sub(r"\W+", "_", name.strip().lower()) for name in df.columns))
