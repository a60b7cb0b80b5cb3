import random
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from storyatlas.llm.fingerprints import (
    aligned_anchors,
    extract_syncmers,
    fingerprint_digest,
    add_fingerprint,
    likeness,
    find_shared_spans,
)
from tests.llm.brute_force import anchor_similarity, extract_anchors, closed_syncmers
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column,
    find_common_runs,
    make_documents,
    get_executed_plan,
    random_words,
)
from tests.support import data_folder, make_df, rows_of


def fingerprint_pairs(spark, pairs):
    pairs_df = make_df(
        spark,
        "doc_id bigint, a string, b string",
        [(doc_id, *pair) for doc_id, pair in enumerate(pairs)],
    )
    return pairs_df.select(
        "doc_id", extract_syncmers("a").alias("a"), extract_syncmers("b").alias("b")
    )


def compare_fingerprints(spark, pairs, compare_fn) -> list:
    return collect_column(
        fingerprint_pairs(spark, pairs).withColumn(
            "result", compare_fn(col("a"), col("b"))
        ),
        "result",
    )


def collect_spans(spark, pairs) -> list[list[tuple]]:
    spans = [[] for _ in pairs]
    for doc_id, *span in rows_of(
        find_shared_spans(fingerprint_pairs(spark, pairs), "a", "b")
    ):
        spans[doc_id].append(tuple(span))
    return spans


@pytest.mark.parametrize("k, s", [(5, 2), (3, 1), (9, 3)])
def test_anchors_match_closed_syncmers(spark, k, s):
    rng = random.Random(k)
    texts = [random_words(rng, 300, vocab_size) for vocab_size in (1, 2, 5, 10**6)]
    fingerprints = collect_column(
        add_fingerprint(make_documents(spark, map(" ".join, texts)), k=k, s=s),
        "anchors",
    )
    for words, anchors in zip(texts, fingerprints):
        assert anchors["positions"] == closed_syncmers(words, k, s)
        kmers = [tuple(words[pos : pos + k]) for pos in anchors["positions"]]
        assert (
            len(set(kmers))
            == len(set(anchors["hashes"]))
            == len(set(zip(kmers, anchors["hashes"])))
        )


def test_shared_span_reports_offsets_in_both_texts(spark):
    rng = random.Random(1)
    passage, left_prefix, right_prefix = (
        random_words(rng, count) for count in (60, 100, 37)
    )
    pairs = [
        (" ".join(left_prefix + passage), "\n".join(right_prefix + passage + ["end"])),
        (" ".join(left_prefix), " ".join(right_prefix)),
    ]
    ((left_start, right_start, n_words),), unrelated, empty = collect_spans(
        spark, [*pairs, (None, "")]
    )
    assert left_start - right_start == 100 - 37
    assert 100 <= left_start <= 102 and 158 <= left_start + n_words <= 160
    assert unrelated == empty == []


def test_spans_match_brute_force_with_repeated_lines(spark):
    rng = random.Random(3)
    lines = [random_words(rng, count) for count in (1, 3, 7, 12, 30)]
    texts = [sum(rng.choices(lines, k=12), []) for _ in range(30)]
    texts += [
        random_words(rng, 80, vocab_size) for vocab_size in (1, 1, 2, 2, 3, 3)
    ] + [lines[4] * 2, lines[4]]
    pairs = list(zip(texts, texts[1:]))
    actual = collect_spans(
        spark, [(" ".join(left), " ".join(right)) for left, right in pairs]
    )
    for (left, right), spans in zip(pairs, actual):
        syncmers, expected = closed_syncmers(left, 5, 2), []
        for left_start, right_start, length in find_common_runs(left, right):
            if run_anchors := [
                start
                for start in syncmers
                if left_start <= start <= left_start + length - 5
            ]:
                expected.append(
                    (
                        run_anchors[0],
                        run_anchors[0] + right_start - left_start,
                        run_anchors[-1] + 5 - run_anchors[0],
                    )
                )
        assert spans == sorted(expected)


def test_similarity_and_aligned_anchors_match_brute_force(spark):
    rng = random.Random(5)
    lines = [" ".join(random_words(rng, count)) for count in (1, 3, 7, 12, 30)]
    pairs = [("", ""), (lines[4], ""), ("", lines[4])]
    for _ in range(200):
        prefix, *suffixes = (rng.choices(lines, k=rng.randrange(8)) for _ in range(3))
        pairs.append(tuple(" ".join(prefix + suffix) for suffix in suffixes))
    assert compare_fingerprints(spark, pairs, likeness) == pytest.approx(
        [anchor_similarity(*pair) for pair in pairs]
    )
    for shift in (0, -3):
        expected = [
            len(
                {(pos + shift, kmer) for pos, kmer in extract_anchors(a)}
                & extract_anchors(b)
            )
            for a, b in pairs
        ]
        assert (
            compare_fingerprints(spark, pairs, partial(aligned_anchors, shift=shift))
            == expected
        )


def test_repeated_line_yields_one_span_per_shift(spark):
    text = " ".join(random_words(random.Random(4), 8) * 20_000)
    (spans,) = collect_spans(spark, [(text, text)])
    assert (
        len(spans) == 2 * 20_000 - 1
        and max(n_words for _, _, n_words in spans) >= 8 * 20_000 - 4
    )


def test_repetitive_log_yields_millions_of_spans_as_rows(spark):
    # Synthetic log data.
    log = "".join(
        f"r{line:05d} GET the index page of the site returned status ok in time\n"
        for line in range(1_500)
    )
    spans = find_shared_spans(fingerprint_pairs(spark, [(log, log)]), "a", "b")
    count, max_words = spans.agg(F.count("*"), F.max("n_words")).first()
    assert count == 1_500 * 1_499 + 1 and max_words >= 13 * 1_500 - 4


def test_similarity_tracks_text_overlap(spark):
    rng = random.Random(2)
    first, second, third = (" ".join(random_words(rng, 1_000)) for _ in range(3))
    ideographs = "".join(chr(0x4E00 + rng.randrange(5_000)) for _ in range(900))
    pairs = [
        (first, first),
        (first, second),
        (f"{first} {second}", f"{first} {third}"),
        (None, ""),
        ("a b", None),
    ]
    actual = compare_fingerprints(
        spark, [*pairs, (ideographs[:600], ideographs[300:])], likeness
    )
    assert actual == [
        1,
        0,
        pytest.approx(1 / 3, abs=0.03),
        1,
        0,
        pytest.approx(1 / 3, abs=0.05),
    ]


def test_handles_edge_cases_duplicate_rows_and_column_collisions(spark):
    docs = make_documents(spark, EDGE_CASE_TEXTS * 2).withColumns(
        {"anchors": lit(1), "words": lit(2)}
    )
    result = add_fingerprint(docs)
    assert result.columns == docs.columns
    sizes = [len(anchors["hashes"]) for anchors in collect_column(result, "anchors")]
    assert (
        sizes[:4] == [0, 0, 0, 1]
        and sizes[6] > 20_000
        and sizes[7] == 200_000 // 32 - 4
    )
    digests = collect_column(
        result.withColumn("digest", fingerprint_digest(col("anchors"))), "digest"
    )
    assert (
        digests[: len(EDGE_CASE_TEXTS)] == digests[len(EDGE_CASE_TEXTS) :]
        and len(set(digests)) == len(EDGE_CASE_TEXTS) - 2
    )
    assert add_fingerprint(make_documents(spark, [])).collect() == []


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_executed_plan(
        add_fingerprint(
            spark.read.parquet(f"{data_folder('sf0.001')}/documents.parquet")
        )
    )
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("regexp_extract_all") == 1
    )
