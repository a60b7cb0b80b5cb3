import hashlib
import json
import random
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from storyatlas.llm import batches, bpe, queries
from storyatlas.llm.token_counts import VectorizedBpeMerger, count_tokens
from storyatlas.llm.vocabulary import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    make_documents,
    get_executed_plan,
    read_table_rows,
    tricky_texts,
)
from tests.support import data_folder, make_df, rows_of


def encode_texts(tokenizer, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def build_kernels(vocabulary):
    return (
        bpe.BacktrackingEncoder(vocabulary),
        bpe.OffsetDecoder(vocabulary),
        VectorizedBpeMerger(vocabulary),
    )


def assert_matches_tokenizer(kernels, tokenizer, texts):
    encoder, decoder, merger = kernels
    expected = encode_texts(tokenizer, texts)
    column = pa.array(texts, pa.string())
    encoded = encoder.encode(column)
    assert encoded.to_pylist() == expected
    assert decoder.decode(encoded).to_pylist() == texts
    assert merger.count(column).to_pylist() == list(map(len, expected))


@pytest.fixture(scope="module")
def kernels(vocabulary):
    return build_kernels(vocabulary)


@settings(deadline=None, max_examples=300)
@given(strategies.lists(tricky_texts, min_size=1, max_size=5))
def test_encode_decode_and_count_match_reference_tokenizer(kernels, tokenizer, texts):
    assert_matches_tokenizer(kernels, tokenizer, texts)


def test_very_long_pre_tokens_match_reference_tokenizer(kernels, tokenizer):
    letters = "".join(random.Random(0).choices(string.ascii_lowercase, k=150_000))
    assert_matches_tokenizer(
        kernels, tokenizer, [letters, "-" * 70_001, "0" * 9_999, " " * 5_000 + "a"]
    )


@pytest.mark.parametrize("seed", range(5))
def test_competing_merges_match_reference_tokenizer(tokenizer, tmp_path, seed):
    rng = random.Random(seed)
    config = json.loads(tokenizer.to_str())
    vocab = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    tokens, merges = list("abc"), []
    while len(merges) < 40:
        left, right = rng.choices(
            tokens, [1 / len(token) ** 2 for token in tokens], k=2
        )
        if left + right not in vocab:
            vocab[left + right] = len(vocab)
            tokens.append(left + right)
            merges.append([left, right])
    config["model"] |= {"vocab": vocab, "merges": merges}
    (path := tmp_path / "tokenizer.json").write_text(
        json.dumps(config | {"added_tokens": []})
    )
    texts = ["".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(2_000)]
    assert_matches_tokenizer(
        build_kernels(Vocabulary.load(str(path))),
        Tokenizer.from_file(str(path)),
        texts + tokens,
    )


def test_rejects_unsupported_tokenizers(tokenizer, tmp_path):
    config = json.loads(tokenizer.to_str()) | {"normalizer": {"type": "Lowercase"}}
    (path := tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(str(path))


def test_memoized_kernel_is_correct_when_cache_is_full(monkeypatch):
    monkeypatch.setattr(batches, "_MEMO_BYTES", 64)
    cache_misses = []
    kernel = batches.MemoizedKernel(
        lambda keys: cache_misses.append(keys.to_pylist()) or pa.compute.negate(keys)
    )
    for keys in ([1, 2, 1], list(range(9)), [2, 8]):
        assert kernel(pa.array(keys)).to_pylist() == [-key for key in keys]
    assert cache_misses == [[1, 2], [0, 3, 4, 5, 6, 7, 8], [8]]


def test_handles_edge_cases_duplicates_and_column_name_collisions(
    spark, vocabulary, tokenizer
):
    texts = EDGE_CASE_TEXTS * 2
    colliding_columns = dict.fromkeys(
        ["token_ids", "decoded", "n_tokens", "a.b"], lit("old")
    )
    docs = make_documents(spark, texts).withColumns(colliding_columns)
    expected = [
        (ids, text or "", len(ids), "old")
        for text, ids in zip(texts, encode_texts(tokenizer, texts))
    ]
    for decoded_df in (
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary),
        bpe.round_trip(docs, vocabulary),
    ):
        result_df = count_tokens(decoded_df, vocabulary)
        assert result_df.columns == docs.columns
        assert [row[2:] for row in rows_of(result_df, "*")] == expected


def test_handles_empty_dataframe(spark, vocabulary):
    encoded_df = bpe.encode(make_documents(spark, []), vocabulary)
    assert count_tokens(bpe.decode(encoded_df, vocabulary), vocabulary).collect() == []


def test_handles_invalid_utf8_and_invalid_token_ids(spark, vocabulary, tokenizer):
    # Deliberately corrupted input: an invalid UTF-8 byte, a truncated token sequence and unknown token IDs.
    malformed_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'61FF62') AS text"
    )
    assert collect_column(
        bpe.decode(bpe.encode(malformed_df, vocabulary), vocabulary), "decoded"
    ) == ["a�b"]
    truncated_ids = tokenizer.encode("😀").ids[:1]
    ids_df = make_df(
        spark,
        "doc_id bigint, token_ids array<int>",
        enumerate([None, [], truncated_ids, [64, None, -1, 10**6, 65]]),
    )
    assert collect_column(bpe.decode(ids_df, vocabulary), "decoded") == [
        "",
        "",
        tokenizer.decode(truncated_ids),
        "ab",
    ]


def test_texts_are_encoded_once_without_a_shuffle(spark, vocabulary):
    docs = spark.read.parquet(f"{data_folder('sf0.001')}/documents.parquet")
    plan = get_executed_plan(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    assert plan.count("ArrowEvalPython") == 2 and "Exchange" not in plan
    assert get_executed_plan(bpe.round_trip(docs, vocabulary)).count("apply(") == 1


def test_queries_match_reference_tokenizer(spark, tokenizer):
    documents = sorted(
        (row["doc_id"], row["text"]) for row in read_table_rows("documents")
    )
    encoded = list(
        zip(documents, encode_texts(tokenizer, [text for _, text in documents]))
    )
    assert rows_of(queries.bpe_round_trip(spark, data_folder("sf0.01"))) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for (doc_id, text), ids in encoded
    ]
    assert rows_of(queries.token_counts(spark, data_folder("sf0.01"))) == [
        (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
        for (doc_id, text), ids in encoded
    ]
