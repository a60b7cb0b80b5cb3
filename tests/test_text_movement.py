"""Test that enrichment shuffles text only once, even when shuffle partitions outnumber input splits."""

import pytest

from storyatlas.models.proper_nouns import ProperNounTagger
from storyatlas.operators.validation import with_publication_date
from storyatlas.plans import enrich
from storyatlas.queries.ingest import scan_archive
from storyatlas.queries.inputs import Inputs
from storyatlas.sources import tables
from tests.support import get_shuffle_columns, capture_query_plans, rows_of


@pytest.fixture
def inputs(spark, folder):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    yield Inputs(spark, folder)
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def count_text_shuffles(spark, job) -> int:
    exchanges = [
        details
        for plan in capture_query_plans(spark, job)
        for operator, details in plan
        if operator == "Exchange"
    ]
    return sum(
        any(name in details for name in ("detail#", "details#", " terms#"))
        for details in exchanges
    )


def test_enrich_articles_shuffles_text_once(spark, inputs):
    articles = with_publication_date(inputs.table("articles", tables.ARTICLES_SCHEMA))
    gazetteer = inputs.gazetteer
    assert (
        count_text_shuffles(
            spark,
            lambda: enrich.enrich_articles(articles, gazetteer, inputs.new_store()),
        )
        == 1
    )


def test_enrich_to_date_partitioned_table_shuffles_text_once(spark, inputs):
    articles = with_publication_date(inputs.table("articles", tables.ARTICLES_SCHEMA))
    gazetteer = inputs.gazetteer
    assert (
        count_text_shuffles(
            spark,
            lambda: enrich.enrich_to_table(articles, gazetteer, inputs.new_store()),
        )
        == 1
    )


def test_enrich_archive_shuffles_text_once(spark, inputs):
    files = inputs.table("archive_files", tables.ARCHIVE_FILES_SCHEMA)
    gazetteer = inputs.gazetteer
    assert (
        count_text_shuffles(
            spark, lambda: enrich.enrich_archive(files, gazetteer, inputs.new_store())
        )
        == 1
    )


def test_extract_archive_returns_records_without_reshuffling_text(spark, inputs):
    tagger = ProperNounTagger.fit(inputs.articles, inputs.lexicon)
    extracted = enrich.extract_archive(
        inputs.archive, inputs.gazetteer, tagger, inputs.new_store()
    )
    assert not any("details" in columns for columns in get_shuffle_columns(extracted))
    source_columns = "file_path", "record_no", "link", "creation_date"
    assert rows_of(extracted, *source_columns) == rows_of(
        scan_archive(spark, inputs.folder), *source_columns
    )
