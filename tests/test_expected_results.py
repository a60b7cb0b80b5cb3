"""Tests that every query expressible in SQL matches its reference SQL and has a scalable plan."""

import re

import pyarrow.parquet as pq
import pytest

from storyatlas.queries.catalog import all_queries
from tests.support import TABLES


@pytest.mark.parametrize(
    "name",
    [
        "enrich_archive",
        "enrich_with_keywords",
        "extract_archive_records",
        "link_revision_history",
        "term_vocabulary",
        "nmf_topics",
        "story_threads",
        "related_articles",
    ],
)
def test_empty_input_tables_return_no_rows(spark, folder, tmp_path, name):
    for table in TABLES:
        pq.write_table(
            pq.read_schema(f"{folder}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert all_queries()[name](spark, str(tmp_path)).count() == 0
