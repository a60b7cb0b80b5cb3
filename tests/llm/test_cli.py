import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from storyatlas.llm import cli, saved
from storyatlas.llm.line_stream import IncrementalLineDeduplicator
from storyatlas.sources.store import Store
from tests.support import rows_of

# Synthetic test documents.
TEXTS = [
    "the dog and the cat are not sleeping",
    "der hund und die katze schlafen nicht",
    "the cat was released under the MIT License",
    "12345",
]
DOCUMENTS = {"doc_id": range(4), "text": TEXTS, "lang": ["en", "de", None, None]}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a CLI command on an input path or a dict of columns and returns the output path."""

    def run_command(
        command: str, source: str | dict, output: str, *options: str
    ) -> str:
        if isinstance(source, dict):
            pq.write_table(
                pa.table(source), source := str(tmp_path / f"{output}.parquet")
            )
        cli.main(
            [command, "--input", source, "--output", str(tmp_path / output), *options],
            spark,
        )
        return str(tmp_path / output)

    return run_command


def read_column(path: str, name: str, sort_key: str = "doc_id") -> list:
    return pq.read_table(path).sort_by(sort_key)[name].to_pylist()


def test_extracts_text_licenses_and_anchors_from_html(run):
    pages = {
        "doc_id": range(4),
        "html": [f"<nav>Home</nav><article><p>{text}</p></article>" for text in TEXTS],
    }
    texts_path = run("extract-text", pages, "texts")
    output_path = run(
        "fingerprint", run("scan-licenses", texts_path, "scanned"), "anchored"
    )
    assert read_column(output_path, "text") == TEXTS and read_column(
        output_path, "licenses"
    ) == [[], [], ["MIT"], []]
    assert all(anchors["hashes"] for anchors in read_column(output_path, "anchors"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("fingerprint", texts_path, "anchored")


def test_identify_languages_filters_with_saved_model(run):
    model_path = run("fit-languages", DOCUMENTS, "model")
    filtered_path = run(
        "identify-languages", DOCUMENTS, "kept", "--model", model_path, "--drop-unknown"
    )
    assert read_column(filtered_path, "lang") == ["en", "de", "en"]


def test_groups_and_drops_duplicates_at_similarity_threshold(run):
    docs = {"doc_id": range(3), "text": ["a b c", "x y", "c b a d"]}
    options = ["--words", "1", "--threshold", "0.75"]
    assert read_column(
        run("group-duplicates", docs, "groups", *options), "component_id"
    ) == [0, 1, 0]
    assert read_column(run("drop-duplicates", docs, "kept", *options), "doc_id") == [
        0,
        1,
    ]


def test_encode_decode_round_trip_preserves_mix_order(run, tokenizer):
    texts = [f"text number {i}" for i in range(30)]
    docs = {
        "doc_id": range(30),
        "text": texts,
        "source": ["web"] * 22 + ["books", "code"] * 4,
    }
    encoded_path = run(
        "encode", run("mix", docs, "mixed", "--weights", "web=1", "*=1"), "encoded"
    )
    counts_path = run("count-tokens", run("decode", encoded_path, "decoded"), "counted")
    assert [
        source == "web" for source in read_column(counts_path, "source", "position")
    ] == ([False] * 4 + [True] * 4) * 2
    expected_texts = [texts[doc_id] for doc_id in read_column(counts_path, "doc_id")]
    assert read_column(counts_path, "text") == expected_texts
    assert read_column(counts_path, "n_tokens") == [
        len(tokenizer.encode(text)) for text in expected_texts
    ]


def test_reshard_accepts_previous_reshard_output(spark, run):
    docs = {"doc_id": range(60), "text": [f"{i:012d}" for i in range(60)]}
    output_path = run(
        "reshard",
        run("reshard", docs, "two", "--shards", "2"),
        "three",
        "--shards",
        "3",
    )
    rows = (
        saved.load_layout(Store(spark, f"{output_path}/layout")).read(spark).collect()
    )
    assert sorted(row.doc_id for row in rows) == list(range(60))
    assert sorted((row.shard, row.slot) for row in rows) == [
        divmod(i, 20) for i in range(60)
    ]


def test_search_uses_saved_index(spark, run):
    index_path = run(
        "build-index",
        {"vec_id": [1, 2, 3], "embedding": [[1.0, 0.0], [4.0, 5.0], [9.0, 9.0]]},
        "index",
    )
    output_path = run(
        "search",
        {"vec_id": [7], "embedding": [[1.0, 1.0]]},
        "found",
        "--index",
        index_path,
        "--neighbours",
        "2",
    )
    assert rows_of(spark.read.parquet(output_path)) == [(7, 1, 1, 1.0), (7, 2, 2, 5.0)]


def test_dedup_lines_removes_lines_seen_in_previous_run(run, tmp_path):
    options = [
        "--index",
        str(tmp_path / "lines"),
        "--least-documents",
        "2",
        "--batches",
        "1",
    ]
    assert (
        read_column(run("dedup-lines", DOCUMENTS, "first", *options), "text") == TEXTS
    )
    new_docs = {"doc_id": [9], "text": [f"{TEXTS[0]}\nsomething new\n{TEXTS[3]}"]}
    assert read_column(run("dedup-lines", new_docs, "second", *options), "text") == [
        "something new\n12345"
    ]


def test_resumed_stream_processes_only_new_files(spark, run, tmp_path):
    (crawl_path := tmp_path / "crawl").mkdir()
    for doc_id in range(2):
        pq.write_table(
            pa.table({"doc_id": [doc_id], "text": [f"{TEXTS[0]}\nown"]}),
            crawl_path / f"{doc_id}.parquet",
        )
        output_path = run(
            "stream-lines", str(crawl_path), "followed", "--least-documents", "2"
        )
    assert rows_of(
        IncrementalLineDeduplicator(spark, output_path).cleaned(), "doc_id", "text"
    ) == [(0, f"{TEXTS[0]}\nown"), (1, "own")]


def test_collapse_runs_changes_only_texts_with_repeated_runs(run):
    docs = {"doc_id": [0, 1], "text": ["so\nit goes it goes it goes", "so\nit goes"]}
    assert read_column(
        run("collapse-runs", docs, "cut", "--least-words", "6"), "text"
    ) == ["so it goes", "so\nit goes"]


def test_shared_prefix_is_written_once(run):
    turns = {
        "conv_id": [1, 2, 2],
        "turn": [0, 0, 1],
        "role": ["user"] * 3,
        "text": ["hello", "hello", "again"],
    }
    output_path = run("share-prefixes", turns, "trie")
    assert read_column(f"{output_path}/nodes", "text", "depth") == [
        None,
        "hello",
        "again",
    ]
    assert read_column(f"{output_path}/endings", "ends", "depth") == [[1], [2]]
    restored = pq.read_table(run("restore-prefixes", output_path, "turns"))
    assert (
        restored.sort_by([("conv_id", "ascending"), ("turn", "ascending")]).to_pydict()
        == turns
    )
