import random
from collections import Counter
from dataclasses import replace

import duckdb
import pytest
from pyspark.sql.functions import lit

from storyatlas.execution import materialize
from storyatlas.llm import queries, saved
from storyatlas.llm.line_dedup import LineRules, dedup_against_index, dedup_lines
from storyatlas.llm.line_index import LINE_KEY_COLUMNS, LineIndex
from storyatlas.sources.store import Store
from tests.llm.brute_force import remove_shared_lines
from tests.llm.support import EDGE_CASE_TEXTS, get_executed_plan
from tests.support import (
    assert_same_table,
    data_folder,
    make_df,
    capture_query_plans,
    rows_of,
)

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
RESULT_COLUMNS = ("doc_id", "text", "n_lines", "dropped_lines")
# Synthetic boilerplate notice.
NOTICE = "All rights are reserved"


def assert_same_rows(result, expected: list[tuple]) -> None:
    assert Counter(map(repr, rows_of(result, *RESULT_COLUMNS))) == Counter(
        map(repr, expected)
    )


def hashes(spark, line_ids: range, doc_id: int):
    return spark.range(line_ids.start, line_ids.stop).selectExpr(
        "xxhash64(id) AS hash_high", "id AS hash_low", f"{doc_id}L AS doc_id"
    )


def test_small_corpus_matches_hand_computed_result(spark):
    line_in_two_docs = "This line is in just two"
    short_line = "é" * 19
    accented_line = "É is not é, but A is a"
    texts = [
        f"{NOTICE}\n{line_in_two_docs}\n{short_line}\n{accented_line}\n{line_in_two_docs}\n",
        f" \t{NOTICE.upper()}\x0b\x0c\r\n{line_in_two_docs}\n {short_line} \n{accented_line}\n{NOTICE}",
        NOTICE,
        f"{NOTICE}\n{short_line}\n{accented_line.lower()}\n{NOTICE}",
        f"\xa0{NOTICE}",
    ]
    assert rows_of(
        dedup_lines(make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts))), *RESULT_COLUMNS
    ) == [
        (
            0,
            f"{line_in_two_docs}\n{short_line}\n{accented_line}\n{line_in_two_docs}\n",
            6,
            [0],
        ),
        (1, f"{line_in_two_docs}\n {short_line} \n{accented_line}", 5, [0, 4]),
        (2, "", 1, [0]),
        (3, texts[3], 4, []),
        (4, texts[4], 1, []),
    ]


@pytest.mark.parametrize(
    "batches, limits, limit", [(1, (5, 6), 10**6), (7, (20, 3), 99), (3, (0, 2), 0)]
)
def test_dedup_matches_brute_force_for_any_batch_count(
    spark, broadcast_limit, batches, limits, limit
):
    broadcast_limit(limit)
    rng = random.Random(batches)

    def make_line() -> str:
        return f"The line numbered {int(rng.paretovariate(0.2))}"

    rows = [
        (2**62 + n, "\n".join(make_line() for _ in range(rng.randrange(9))))
        for n in range(3_000)
    ]
    result = dedup_lines(
        make_df(spark, DOCUMENTS_SCHEMA, rows), LineRules(*limits), batches
    )
    assert_same_rows(result, remove_shared_lines(rows, *limits))


def test_index_runs_stay_sorted_disjoint_and_compacted(spark):
    index, run_sizes = replace(LineIndex.empty(spark), period=2), []
    for batch in range(7):
        index = index.add(hashes(spark, range(50 * batch, 50 * batch + 100), batch))
        run_sizes.append([run.batches for run in index.runs])
    assert run_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1], [4, 1, 1], [4, 2, 1]]
    assert rows_of(index.read(*index.runs), "hash_low", "doc_id") == [
        (n, max(n // 50 - 1, 0)) for n in range(400)
    ]
    for file in index.read(*index.runs).inputFiles():
        stored_keys = spark.read.parquet(file).select(LINE_KEY_COLUMNS).collect()
        assert stored_keys == sorted(stored_keys)

    plan = get_executed_plan(index.unseen(hashes(spark, range(500), 9)))
    assert (
        plan.count("SortMergeJoin")
        == plan.count("LeftAnti")
        == plan.count("Bucketed: true")
        == 3
    )
    assert plan.count("Exchange") == plan.count("- Sort ") == 1
    assert plan.index("LeftAnti") < plan.index("Exchange") < plan.index("partial_max")
    assert spark.catalog.listTables() == []


def test_each_batch_stores_cumulative_counts_for_its_own_lines_only(spark):
    index, expected_counts, run_sizes = (
        replace(LineIndex.empty(spark), period=2),
        Counter(),
        [],
    )
    for doc_id, line_ids in enumerate(
        [range(40), range(30, 50), range(5), range(35, 60), range(3, 38)]
    ):
        lines = hashes(spark, line_ids, doc_id)
        index = index.tallied(lines.union(lines))
        expected_counts.update(line_ids)
        run_sizes.append([run.batches for run in index.tallies])
        latest_counts = rows_of(
            index.repeat_counts(index.tallies[-1]), "hash_low", "repeats", "sightings"
        )
        assert latest_counts == [
            (line_id, expected_counts[line_id], 2) for line_id in line_ids
        ]
    assert run_sizes == [[1], [1, 1], [2, 1], [2, 1, 1], [4, 1]]
    assert (
        dict(rows_of(index.repeat_counts(*index.tallies), "hash_low", "repeats"))
        == expected_counts
    )

    def count_shuffles(base_index: LineIndex) -> int:
        hashes_df = materialize(hashes(spark, range(9), 0))
        plans = capture_query_plans(spark, lambda: base_index.tallied(hashes_df))
        return sum(name == "Exchange" for plan in plans for name, _ in plan)

    assert 0 < count_shuffles(index) == count_shuffles(LineIndex.empty(spark))


def test_new_session_resumes_from_saved_index(spark, tmp_path):
    saved.save_line_index(
        Store(spark, f"{tmp_path}/state"),
        LineIndex.empty(spark, f"{tmp_path}/it's runs"),
    )
    deduplicated_texts = []
    for doc_id in range(3):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", str(2 + doc_id))
        store = Store(session, f"{tmp_path}/state")
        docs = make_df(session, DOCUMENTS_SCHEMA, [(doc_id, f"{NOTICE}\nOwn")])
        deduplicated_df, index = dedup_against_index(saved.load_line_index(store), docs)
        saved.save_line_index(store, index)
        deduplicated_texts.append(deduplicated_df.first().text)
    assert deduplicated_texts == [f"{NOTICE}\nOwn", f"{NOTICE}\nOwn", "Own"]


def test_handles_edge_cases_duplicate_rows_and_column_collisions(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 3),
        (None, NOTICE),
        (None, f"x\n{NOTICE}"),
        (-1, f"{NOTICE}\n" * 100_000),
    ]
    rows += [(50, f"{NOTICE}\nA line of one document only")] * 3 + [
        (-1, f"Its own line\n{NOTICE}")
    ] * 2
    colliding_columns = (
        "n_lines",
        "dropped_lines",
        "line",
        "lines",
        "text_hash",
        "numbers",
    )
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        dict.fromkeys(colliding_columns, lit("kept"))
    )
    result = dedup_lines(docs)
    assert sorted(result.columns) == sorted(docs.columns)
    assert_same_rows(result, remove_shared_lines(rows))
    assert set(rows_of(result, *colliding_columns[2:])) == {("kept",) * 4}
    assert dedup_lines(make_df(spark, DOCUMENTS_SCHEMA, [])).collect() == []


def test_query_matches_reference_sql(spark):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_folder('sf0.01')}/documents.parquet").create_view(
        "documents"
    )
    expected = connection.sql(queries.DEDUPLICATED_LINES_SQL).to_arrow_table()
    assert sum(expected["n_dropped"].to_pylist()) > 0
    assert_same_table(
        queries.deduplicated_lines(spark, data_folder("sf0.01")).toArrow(), expected
    )
