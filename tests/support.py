"""Helpers shared by the tests."""

import os
import re
from collections.abc import Callable, Iterable
from datetime import date
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storyatlas.queries.expected import resolve_dependencies

TABLES = (
    "articles",
    "archive_files",
    "feed_messages",
    "gazetteer",
    "gazetteer_next",
    "lemmas",
    "stop_words",
)


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame, repartitioned so that it exercises codegen as a file source would."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct).repartition(2)


def make_articles(
    spark: SparkSession,
    bodies: Iterable[str | None],
    header: str | None = None,
    published: date | None = None,
) -> DataFrame:
    """Create one article per body, with sequential IDs starting at 0."""
    schema = "article_id bigint, header string, summary string, detail string, publication_date date"
    return make_df(
        spark,
        schema,
        [(index, header, None, body, published) for index, body in enumerate(bodies)],
    )


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls first."""
    rows = [tuple(row) for row in result.select(*(columns or result.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_shuffle_columns(result: DataFrame) -> list[list[str]]:
    """Return the input columns of each shuffle in the physical plan."""
    plan = result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    return [
        re.findall(r"(\w+)#", columns)
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


def capture_query_plans(
    spark: SparkSession, job: Callable[[], object]
) -> list[list[tuple[str, str]]]:
    """Run a job and return the (name, details) of each operator per query, including checkpoints and writes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    job()
    executions = (
        status_store.execution(exec_id)
        for exec_id in range(previous_id + 1, get_last_execution_id() + 1)
    )
    plans = []
    for text in (
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ):
        tree, _, details = text.partition("\n\n\n")
        final_op_ids = re.findall(r"\((\d+)\)", tree.partition("== Initial Plan ==")[0])
        operators = {
            op_id: rest
            for op_id, *rest in re.findall(
                r"(?ms)^\((\d+)\) (\w+)(.*?)(?:\n\n|\Z)", details
            )
        }
        plans.append([tuple(operators[op_id]) for op_id in final_op_ids])
    # Skip commands that only launch another query: they report its logical plan, which has no Scan operator.
    return [plan for plan in plans if any(name == "Scan" for name, _ in plan)]


def write_files(root: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in TABLES:
        connection.sql(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')"
        )
    return connection


class ExpectedResults:
    """Runs the reference SQL files against one data folder and caches their results."""

    def __init__(self, folder: str | Path) -> None:
        self._connection = connect_duckdb(folder)

    def sql(self, statement: str) -> pa.Table:
        for name, query in resolve_dependencies(statement).items():
            self._connection.sql(f"CREATE TABLE IF NOT EXISTS {name} AS {query}")
        return self._connection.sql(statement).to_arrow_table()

    def close(self) -> None:
        self._connection.close()

    def rows(self, statement: str) -> list[dict]:
        return self.sql(statement).to_pylist()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    assert actual.column_names == expected.column_names
    float_names = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]

    def to_sorted_rows(table: pa.Table) -> list[tuple[str, list]]:
        columns = {
            name: (
                column.cast(pa.int64())
                if pa.types.is_timestamp(column.type)
                else column
            ).to_pylist()
            for name, column in zip(table.column_names, table.columns)
        }
        floats = [columns.pop(name) for name in float_names]
        return sorted(
            (repr(row), [values[i] for values in floats])
            for i, row in enumerate(zip(*columns.values()))
        )

    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    actual_keys = [key for key, _ in actual_rows]
    expected_keys = [key for key, _ in expected_rows]
    if actual_keys != expected_keys:
        extra = sorted(set(actual_keys) - set(expected_keys))
        missing = sorted(set(expected_keys) - set(actual_keys))
        raise AssertionError(
            f"{len(actual_rows)} rows for {len(expected_rows)}; unexpected {extra[:3]}; missing {missing[:3]}"
        )
    actual_floats, expected_floats = (
        np.array([floats for _, floats in rows], float)
        for rows in (actual_rows, expected_rows)
    )
    np.testing.assert_allclose(actual_floats, expected_floats, rtol=1e-9)
