from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from storyatlas.llm.mixing import compute_tempered_weights
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import data_folder


def read_documents() -> pa.Table:
    return pq.read_table(f"{data_folder('sf0.001')}/documents.parquet")


def test_each_stage_transforms_the_previous_stage_output(spark, tokenizer, tmp_path):
    rows = read_documents().to_pylist()
    longest = max(rows, key=lambda row: len(row["text"]))
    injected_texts = [
        *EDGE_CASE_TEXTS,
        "12345 !!!",
        longest["text"],
        longest["text"] + " extra",
    ]
    rows += [
        {"doc_id": 10_000 + i, "text": text} for i, text in enumerate(injected_texts)
    ] + rows[:3]
    rows = [row | {"source": "large" if i % 4 else None} for i, row in enumerate(rows)]
    table = pa.Table.from_pylist(rows, read_documents().schema)
    for name in ("row", "score", "position", "token_ids"):
        table = table.append_column(name, pa.nulls(len(table), pa.int32()))
    pq.write_table(table, tmp_path / "documents.parquet")

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    results = []
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == table.column_names
        stage(spark, docs, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        results.append(docs.collect())
    identified_ids, deduped_ids, mixed_ids, encoded_ids = (
        sorted(row.doc_id for row in result) for result in results
    )

    assert set(table["doc_id"].to_pylist()) - set(identified_ids) == {
        10_000,
        10_001,
        10_002,
        10_008,
    }
    assert len({row.text for row in results[1]}) == len(deduped_ids) and not {
        10_009,
        10_010,
    } & set(deduped_ids)
    assert longest["text"] in {row.text for row in results[1]}
    assert set(mixed_ids) < set(deduped_ids) and encoded_ids == mixed_ids
    weights = dict(
        compute_tempered_weights(
            spark.read.parquet(str(tmp_path / "drop_near_duplicates"))
        ).collect()
    )
    assert Counter(row.source for row in results[2]) == weights
    assert sorted(row.position for row in results[3]) == list(range(len(mixed_ids)))
    is_large = [
        row.source == "large"
        for row in sorted(results[3], key=lambda row: row.position)
    ]
    share = weights["large"] / len(mixed_ids)
    assert all(
        abs(seen - share * length) < 4
        for length, seen in enumerate(accumulate(is_large), 1)
    )
    texts = {row.doc_id: row.text for row in results[2]}
    assert all(
        row.round_trips and row.token_ids == tokenizer.encode(texts[row.doc_id]).ids
        for row in results[3]
    )


def test_encodes_in_memory_documents(spark):
    encoded_df = corpus_pipeline.encode_texts(
        spark, spark.createDataFrame(read_documents().slice(0, 5)), ""
    )
    assert [(row.position, row.round_trips) for row in encoded_df.collect()] == [
        (None, True)
    ] * 5


def test_handles_empty_corpus(spark, tmp_path):
    pq.write_table(read_documents().slice(0, 0), tmp_path / "documents.parquet")
    assert (
        corpus_pipeline.run(spark, str(tmp_path))
        .select("doc_id", "token_ids")
        .collect()
        == []
    )
