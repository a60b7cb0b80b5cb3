import uuid
from contextlib import closing

import pytest
from pyspark.sql import SparkSession

from storyatlas.execution import BROADCAST_LIMIT_KEY
from storyatlas.operators.gazetteer import Gazetteer
from storyatlas.operators.lexicon import load_lexicon
from storyatlas.session import build_session
from storyatlas.sources import tables
from tests import odd_rows
from tests.support import ExpectedResults, data_folder, make_df


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.master": "local[*]",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def folder(tmp_path_factory) -> str:
    """Return a folder with the smallest-scale tables, each extended with edge-case rows."""
    return odd_rows.extend_tables(
        data_folder("sf0.001"), tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def expected(folder):
    with closing(ExpectedResults(folder)) as results:
        yield results


@pytest.fixture(scope="session")
def lexicon(spark):
    stop_words_df = make_df(
        spark,
        tables.STOP_WORDS_SCHEMA,
        [(word,) for word in "the a on of and in".split()],
    )
    return load_lexicon(
        stop_words_df,
        make_df(spark, tables.LEMMAS_SCHEMA, [("talks", "talk"), ("falls", "fall")]),
    )


@pytest.fixture(scope="session")
def gazetteer(spark, lexicon) -> Gazetteer:
    return Gazetteer.load(
        make_df(spark, "locations string", [(name,) for name in odd_rows.PLACES]),
        lexicon,
    )


@pytest.fixture(params=["local", "hadoop only"])
def reach(request, spark, tmp_path):
    """Return the session and ``tmp_path``, either as a local path or as a ViewFS URI that Arrow cannot open."""
    if request.param == "local":
        return spark, str(tmp_path)
    mount_table = f"t{uuid.uuid4().hex}"
    spark.conf.set(f"fs.viewfs.mounttable.{mount_table}.link./news", tmp_path.as_uri())
    return spark, f"viewfs://{mount_table}/news"


@pytest.fixture
def broadcast_limit(spark):
    """Yield a function that sets the broadcast limit, in bytes, for the rest of the test."""
    yield lambda limit_bytes: spark.conf.set(BROADCAST_LIMIT_KEY, str(limit_bytes))
    spark.conf.unset(BROADCAST_LIMIT_KEY)
