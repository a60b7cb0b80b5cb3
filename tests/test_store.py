from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from storyatlas import execution
from storyatlas.sources import filesystem
from storyatlas.sources.store import (
    CSV,
    JSON,
    PARQUET,
    Dataset,
    CompactionPolicy,
    Store,
)
from tests.support import make_df, rows_of, write_files

LOG = Dataset("log", "key string, n bigint")
TOTALS = Dataset(
    "totals", LOG.schema, merge=lambda df: df.groupBy("key").agg(F.sum("n").alias("n"))
)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "output {1}"))


def test_rerun_replaces_output(spark, store):
    assert store.read(LOG).collect() == []
    before = store.publish(LOG, LOG.single_row(spark, "a", 1))
    assert rows_of(store.publish(LOG, LOG.single_row(spark, "b", 2))) == [("b", 2)]
    assert rows_of(before) == [("a", 1)]


def test_append_with_commit_number_is_idempotent(spark, store):
    for commit_number in (0, 1, 1):
        store.append({LOG: LOG.single_row(spark, "a", commit_number)}, commit_number)
    assert rows_of(store.read(LOG)) == [("a", 0), ("a", 1)]


def test_commit_is_atomic_across_datasets(spark, store):
    df = LOG.single_row(spark, "a", 1)
    store.append({LOG: df, TOTALS: df})
    with pytest.raises(Exception, match="disk full"):
        store.append(
            {
                LOG: df,
                TOTALS: df.withColumn("n", raise_error("disk full").cast("bigint")),
            }
        )
    assert rows_of(store.read(LOG)) == [("a", 1)]
    store.append({LOG: df, TOTALS: df})
    assert rows_of(store.read(TOTALS)) == [("a", 2)]


def test_compaction_preserves_results_and_limits_folders_read(spark, store):
    for commit_number in range(5):
        df = make_df(
            spark, LOG.schema, [("all", 1), ("all", 1), (f"only {commit_number}", 1)]
        )
        store.merge({TOTALS: df, LOG: df}, compact_every=3)
    assert len(store.current_folders()) == 2
    assert rows_of(store.read(TOTALS)) == [("all", 10)] + [
        (f"only {commit_number}", 1) for commit_number in range(5)
    ]
    assert store.read(LOG).count() == 15


def parse_commit_numbers(folders: list[str]) -> list[int]:
    return [int(folder.rpartition("/")[2].partition("-")[0]) for folder in folders]


def test_appends_are_compacted_in_tiers_and_replays_are_idempotent(spark, store):
    layouts = []
    for commit_number in (0, 1, 1, 2, 3, 3, 4, 5, 6):
        store.append(
            {LOG: LOG.single_row(spark, "a", commit_number)},
            commit_number,
            CompactionPolicy(every=2),
        )
        layouts.append(parse_commit_numbers(store.current_folders()))
        assert rows_of(store.read(LOG)) == [("a", n) for n in range(commit_number + 1)]
    assert layouts == [[0], [1], [1], [1, 2], [3], [3], [3, 4], [3, 5], [3, 5, 6]]
    assert parse_commit_numbers(store.superseded_folders()) == [0, 1, 2, 4]


def test_write_amplification_is_bounded_over_a_year_of_per_minute_commits():
    num_commits = 365 * 24 * 60
    policy = CompactionPolicy()
    assert (
        sum(
            commit_number - policy.reach(commit_number)
            for commit_number in range(num_commits)
        )
        < 4 * num_commits
    )


def test_compaction_skips_large_folders(spark, store):
    large_df = spark.range(5_000).selectExpr("sha2(string(id), 256) AS key", "id AS n")
    for df in (
        LOG.single_row(spark, "a", 1),
        large_df,
        *[LOG.single_row(spark, "b", 2)] * 2,
    ):
        store.append({LOG: df}, gathering=CompactionPolicy(every=4, most_bytes=50_000))
    assert parse_commit_numbers(store.current_folders()) == [0, 1, 3]
    assert store.read(LOG).count() == 5_003


def test_failed_compaction_loses_no_data_and_retry_excludes_replaced_rows(spark, store):
    df = LOG.single_row(spark, "a", 1)
    policy = CompactionPolicy(every=4)
    store.append({LOG: LOG.single_row(spark, "replaced", 0)})
    store.replace({LOG: df})
    store.append({LOG: df})
    with pytest.raises(Exception, match="disk full"):
        store.append(
            {LOG: df.withColumn("n", raise_error("disk full").cast("bigint"))},
            gathering=policy,
        )
    assert rows_of(store.read(LOG)) == [("a", 1)] * 2
    store.append({LOG: df}, gathering=policy)
    assert (
        parse_commit_numbers(store.current_folders()),
        rows_of(store.read(LOG)),
    ) == ([3], [("a", 1)] * 3)


@pytest.mark.parametrize(
    "file_format", [PARQUET, JSON, CSV], ids=lambda file_format: file_format.name
)
def test_compaction_preserves_values_and_reduces_file_count(
    spark, tmp_path, file_format
):
    log = Dataset("log", LOG.schema, file_format)
    edge_cases = [
        (key, None)
        for key in (
            None,
            "",
            " ",
            "null",
            '"',
            'a,"b"\r\nc\\',
            "\\",
            "\u00ad\t\U0001f600\n",
        )
    ]
    compacted = Store(spark, f"{tmp_path}/gathered")
    baseline = Store(spark, f"{tmp_path}/plain")
    for rows in (edge_cases, [], edge_cases, [("last", 1)]):
        compacted.append(
            {log: make_df(spark, log.schema, rows)}, gathering=CompactionPolicy(every=4)
        )
        baseline.append({log: make_df(spark, log.schema, rows)})
    assert sorted(map(repr, compacted.read(log).collect())) == sorted(
        map(repr, baseline.read(log).collect())
    )
    assert len(compacted.read(log).inputFiles()) < len(baseline.read(log).inputFiles())


def test_commit_lookup_uses_one_listing_for_thousands_of_commits(
    spark, tmp_path, monkeypatch
):
    commit_types = {
        number: "replaces" if number == 500 else "appends" for number in range(2_500)
    }
    markers = {
        f"_commits/{number // 1000:05d}/{number:08d}-0a1b2c3d.{kind}": ""
        for number, kind in commit_types.items()
    }
    store = Store(spark, write_files(tmp_path, markers))
    calls = []
    glob = filesystem.glob
    monkeypatch.setattr(
        filesystem, "glob", lambda *args: calls.append(args) or glob(*args)
    )
    assert store.current_folders() == [
        f"{tmp_path}/{number:08d}-0a1b2c3d" for number in range(500, 2_500)
    ]
    assert (store.next_number(), store.has(1_999), store.has(2_500), len(calls)) == (
        2_500,
        True,
        False,
        4,
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_checkpoint_dir(cluster_session)


def test_broadcasts_only_when_measured_size_is_within_limit(spark, broadcast_limit):
    def get_join_plan():
        joined = spark.range(10).join(
            execution.broadcast_if_small(spark.range(5)), "id"
        )
        return joined._jdf.queryExecution().executedPlan().toString()

    assert "BroadcastHashJoin" in get_join_plan()
    broadcast_limit(100)
    assert "BroadcastHashJoin" not in get_join_plan()
