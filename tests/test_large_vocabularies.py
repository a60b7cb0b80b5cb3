"""Test that models exceeding the broadcast limit produce the same results with little extra shuffling."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from storyatlas.execution import with_session_conf
from storyatlas.models import factors, saved
from storyatlas.models.blocks import to_blocks, unpack_block
from storyatlas.models.classifier import TextClassifier
from storyatlas.models.proper_nouns import ProperNounTagger
from storyatlas.models.solvers import Lda, Nmf
from storyatlas.models.topics import TopicModel, consensus_topics, fit_models
from storyatlas.operators import lookup, places, terms, tree_sum
from storyatlas.operators.terms import Corpus
from storyatlas.reports import themes
from storyatlas.sources.store import Store
from tests.support import (
    make_articles,
    assert_same_table,
    get_shuffle_columns,
    make_df,
    capture_query_plans,
    rows_of,
)


@pytest.fixture(scope="module")
def reports(spark):
    """Synthetic articles, each with one shared place name and one unique place name."""
    return make_articles(
        spark,
        [
            f"Crews reached Lahore today. Rain hit Town{n} and lahore hard"
            for n in range(40)
        ],
    )


def test_place_extraction_with_large_tagger_does_not_shuffle_tokens(
    reports, gazetteer, broadcast_limit
):
    rules = places.MatchRules(tagger=ProperNounTagger.fit(reports, gazetteer.lexicon))
    expected = rows_of(places.extract_place_candidates(reports, gazetteer, rules))
    broadcast_limit(1_500)
    candidates = places.extract_place_candidates(reports, gazetteer, rules)
    assert not any("pos" in columns for columns in get_shuffle_columns(candidates))
    assert expected and rows_of(candidates) == expected


def test_classifier_matches_naive_bayes_without_shuffling_article_token_pairs(
    spark, broadcast_limit
):
    rng = random.Random(0)
    words = ["", *(f"w{n}" for n in range(60))]
    bags = [
        (n, f"l{n % 7}", ["", *rng.choices(words[1:], k=300 if n == 0 else 12)])
        for n in range(70)
    ]
    examples = make_df(
        spark, "article_id bigint, label string, tokens array<string>", bags
    )
    tf = np.array([[tokens.count(word) for word in words] for _, _, tokens in bags])
    counts = np.array([tf[label::7].sum(axis=0) for label in range(7)]) + 0.3
    scores = tf @ np.log(counts / counts.sum(axis=1, keepdims=True)).T
    confidence = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
    expected = [
        (n, f"l{scores[n].argmax()}", pytest.approx(confidence[n], abs=1e-4))
        for n in range(70)
    ]
    broadcast_limit(0)
    classifier = TextClassifier.fit(examples)
    predictions = classifier.predict(examples)
    shuffle_columns = [set(columns) for columns in get_shuffle_columns(predictions)]
    assert not any(
        "article_id" in columns and columns & {"token", "term", "gains"}
        for columns in shuffle_columns
    )
    assert rows_of(predictions) == expected
    chunked_examples = examples.selectExpr(
        "article_id",
        "explode(array(slice(tokens, 1, 5), slice(tokens, 6, 300))) tokens",
    )
    assert rows_of(classifier.predict(chunked_examples)) == expected


@pytest.fixture(scope="module")
def wordy(spark):
    """Synthetic articles on three topics, with two unique terms per article."""
    rng = random.Random(0)
    bodies = [
        " ".join(f"{'xyz'[n % 3]}{rng.randrange(12)}" for _ in range(40))
        for n in range(90)
    ]
    return make_articles(
        spark, [f"{body} only{n} just{n}" for n, body in enumerate(bodies)]
    )


@pytest.fixture(scope="module")
def corpus(wordy, lexicon):
    return Corpus.fit(wordy, lexicon)


def test_only_rare_term_factors_are_shuffled(corpus, broadcast_limit):
    solvers = Lda(3, max_passes=2), Nmf(3, max_passes=2)
    blocks, models = fit_models(corpus, *solvers)
    expected_shares = [
        [shares for _, shares in rows_of(model.shares(blocks))] for model in models
    ]
    broadcast_limit(5_000)
    blocks, models = fit_models(corpus, *solvers)
    for model, expected in zip(models, expected_shares):
        assert rows_of(model.factors._rare.select("df").distinct()) == [(1,)]
        np.testing.assert_allclose(
            [shares for _, shares in rows_of(model.shares(blocks))], expected, atol=1e-5
        )


def test_consensus_topics_skip_factor_join_within_broadcast_limit(
    corpus, broadcast_limit
):
    expected = rows_of(consensus_topics(corpus, topics=1, model_topics=3))
    broadcast_limit(10_000)
    topics_df = consensus_topics(corpus, topics=1, model_topics=3)
    assert not any("factors" in columns for columns in get_shuffle_columns(topics_df))
    assert rows_of(topics_df) == expected


def test_sweep_selects_factor_storage_by_model_size(corpus, broadcast_limit):
    broadcast_limit(10_000)
    _, models = fit_models(corpus, Nmf(3, max_passes=1), Nmf(10, max_passes=1))
    assert [type(model.factors) for model in models] == [
        factors.BroadcastFactors,
        factors.TableFactors,
    ]


def test_training_pass_over_many_blocks_does_not_shuffle(spark, corpus, monkeypatch):
    monkeypatch.setattr(tree_sum, "_GATHER_BYTES", 0)
    blocks, (model,) = fit_models(
        Corpus(corpus.bags.repartition(12), corpus.vocabulary), Lda(3, max_passes=1)
    )
    (plan,) = capture_query_plans(spark, lambda: model.factors.advance(blocks))
    assert "Exchange" not in dict(plan)


def test_partial_sums_use_sparse_serialization(spark):
    sums = np.zeros((5, 10_000))
    sums[:, ::100] = np.arange(500).reshape(5, 100)
    part = tree_sum.serialize_part([sums, np.arange(3)])
    assert len(part) < sums.nbytes / 20
    matrix_total, vector_total = tree_sum.sum_parts(
        make_df(spark, "part binary", [(part,), (None,), (part,)]), sums.nbytes
    )
    assert (matrix_total == 2 * sums).all() and vector_total.tolist() == [0, 2, 4]


def test_loaded_model_is_broadcast_when_factors_fit_limit(
    spark, corpus, broadcast_limit, tmp_path
):
    store = Store(spark, str(tmp_path))
    blocks, (model,) = fit_models(corpus, Nmf(3, max_passes=2))
    saved.save_topic_model(store, model, corpus.vocabulary)
    broadcast_limit(10_000)
    shares = saved.load_topic_model(store).shares(blocks)
    assert not get_shuffle_columns(shares)
    assert rows_of(shares) == rows_of(model.shares(blocks))


def test_large_tagger_returns_same_odds_without_shuffling_tokens(
    spark, reports, lexicon, broadcast_limit
):
    tagger = ProperNounTagger.fit(reports, lexicon)
    bodies = ["rain hit TOWN7 and town\N{SOFT HYPHEN}31. Newtown12 of town3", "", None]
    unseen_articles = make_articles(spark, bodies).select("article_id", "detail")
    expected_results = [
        rows_of(tagger.tag(unseen_articles, lexicon, by_segment))
        for by_segment in (True, False)
    ]
    broadcast_limit(1_500)
    for by_segment, expected in zip((True, False), expected_results):
        tagged = tagger.tag(unseen_articles, lexicon, by_segment)
        assert not any("pos" in columns for columns in get_shuffle_columns(tagged))
        assert rows_of(tagged) == expected


def test_large_saved_tagger_supports_composite_keys(
    spark, reports, lexicon, broadcast_limit, tmp_path
):
    store = Store(spark, str(tmp_path))
    ProperNounTagger.fit(reports, lexicon).save(store)
    key_expr = "struct(string(article_id % 3) AS file_path, article_id DIV 3 AS record_no) AS article_id"
    records = reports.selectExpr(key_expr, "detail")
    tagger = ProperNounTagger.load(store)
    expected = rows_of(tagger.tag(records, lexicon))
    broadcast_limit(1_500)
    tagged = tagger.tag(records, lexicon)
    assert not any("pos" in columns for columns in get_shuffle_columns(tagged))
    assert rows_of(tagged) == expected


def test_topic_trends_skip_factor_join_within_broadcast_limit(
    wordy, corpus, broadcast_limit
):
    located = wordy.selectExpr(
        "article_id",
        "article_id % 2 AS focus_location",
        "DATE'2024-01-05' publication_date",
    )

    def compute_trends():
        blocks, (model,) = fit_models(corpus, Nmf(3, max_passes=2))
        return themes.get_place_topic_trends(located, model, blocks)

    expected = compute_trends().toArrow()
    broadcast_limit(10_000)
    actual = compute_trends()
    assert not any("factors" in columns for columns in get_shuffle_columns(actual))
    assert_same_table(actual.toArrow(), expected)


def test_term_weight_partitions_scale_with_corpus_size(
    wordy, corpus, gazetteer, monkeypatch
):
    located = wordy.select("article_id").crossJoin(
        gazetteer.names.selectExpr("min(name) AS focus_location")
    )
    monkeypatch.setattr(terms, "_USES_PER_TASK", 100)
    partitioned_corpus = Corpus.fit(wordy, gazetteer.lexicon)
    assert (
        partitioned_corpus.weights().rdd.getNumPartitions()
        > corpus.weights().count() / 100
    )
    actual, expected = (
        themes.get_place_keywords(located, c, gazetteer).toArrow()
        for c in (partitioned_corpus, corpus)
    )
    assert len(expected) == 10
    assert_same_table(actual, expected)


def test_consensus_topics_skip_factor_join_with_composite_keys(corpus, broadcast_limit):
    key_expr = "struct(string(article_id % 3) AS file_path, article_id DIV 3 AS record_no) AS article_id"
    rekeyed_corpus = Corpus(
        corpus.bags.selectExpr(key_expr, "terms"), corpus.vocabulary
    )
    expected = rows_of(consensus_topics(rekeyed_corpus, topics=1, model_topics=3))
    broadcast_limit(10_000)
    topics_df = consensus_topics(rekeyed_corpus, topics=1, model_topics=3)
    assert not any("factors" in columns for columns in get_shuffle_columns(topics_df))
    assert rows_of(topics_df) == expected


def test_small_arrow_batches_are_merged_into_one_block(corpus):
    bags = with_session_conf(
        corpus.bags.coalesce(1), {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    assert rows_of(
        to_blocks(Corpus(bags, corpus.vocabulary)).selectExpr("size(ids)")
    ) == [(90,)]


def test_to_blocks_skips_join_when_packed_vocabulary_fits_broadcast_limit(
    spark, corpus, broadcast_limit
):
    def uses_sort_merge_join(limit: int) -> bool:
        broadcast_limit(limit)
        return any(
            "SortMergeJoin" in dict(plan)
            for plan in capture_query_plans(spark, lambda: to_blocks(corpus))
        )

    packed_bytes = sum(
        len(term.encode()) + 12 for (term,) in rows_of(corpus.vocabulary.terms, "term")
    )
    assert [
        uses_sort_merge_join(packed_bytes),
        uses_sort_merge_join(packed_bytes - 1),
    ] == [False, True]


def measure_checkpoint_bytes(spark, job) -> int:
    """Return the uncompressed size in bytes of the checkpoints a job writes (this session compresses them)."""
    java_io = spark._jvm.java.io
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_dirs = set(checkpoint_dir.glob("rdd-*"))
    keepalive_ref = job()
    files = [
        str(path)
        for rdd_dir in set(checkpoint_dir.glob("rdd-*")) - existing_dirs
        for path in rdd_dir.glob("part-*")
    ]
    streams = (
        spark._jvm.net.jpountz.lz4.LZ4BlockInputStream(java_io.FileInputStream(path))
        for path in files
    )
    total_bytes = sum(
        stream.transferTo(java_io.OutputStream.nullOutputStream()) for stream in streams
    )
    del keepalive_ref
    return total_bytes


@pytest.fixture(scope="module")
def long_tailed(spark, lexicon):
    """Synthetic corpus where each article has one common term, one shared with nearby articles and 40 unique terms."""
    bodies = [
        f"subject{n % 3} near{n // 4} " + " ".join(f"only{n}x{k}" for k in range(40))
        for n in range(60)
    ]
    return Corpus.fit(make_articles(spark, bodies), lexicon)


def test_training_pass_checkpoints_only_one_copy_of_rare_term_factors(
    spark, long_tailed, broadcast_limit
):
    broadcast_limit(300)
    blocks, (model,) = fit_models(long_tailed, Lda(5, max_passes=1))
    factor_bytes = 8 * 5 * long_tailed.vocabulary.terms.count()
    assert (
        factor_bytes
        < measure_checkpoint_bytes(spark, lambda: model.factors.advance(blocks))
        < 1.5 * factor_bytes
    )


def test_block_local_term_factors_apply_to_other_blocks(corpus, broadcast_limit):
    other_blocks = to_blocks(
        Corpus(
            corpus.bags.filter("article_id % 2 = 0").repartition(3), corpus.vocabulary
        )
    )

    def fit_and_score() -> list[np.ndarray]:
        _, (model,) = fit_models(corpus, Nmf(3, max_passes=3))
        return [
            np.array([row[-1] for row in rows_of(df)])
            for df in (model.term_weights(), model.shares(other_blocks))
        ]

    expected_results = fit_and_score()
    broadcast_limit(500)
    for actual, expected in zip(fit_and_score(), expected_results):
        np.testing.assert_allclose(actual, expected, atol=1e-8)


def test_corpus_packing_is_compact_and_lossless(spark, lexicon):
    rng = random.Random(0)
    bodies = [
        " ".join(f"w{rng.randrange(600)}" for _ in range(150)) for _ in range(600)
    ]
    dense_corpus = Corpus.fit(
        make_articles(spark, [*bodies, "w1 " * 70_000 + "w2", "w2"]), lexicon
    )
    expected = rows_of(dense_corpus.weights(), "article_id", "term", "weight")
    assert measure_checkpoint_bytes(spark, lambda: to_blocks(dense_corpus)) < 1.5 * len(
        expected
    )
    blocks = [
        unpack_block(batch, row)
        for batch in to_blocks(dense_corpus).toArrow().to_batches()
        for row in range(len(batch))
    ]
    actual = sorted(
        entry
        for block in blocks
        for entry in zip(
            np.repeat(block.ids, block.sizes),
            block.terms.take(block.columns).to_pylist(),
            block.weights,
        )
    )
    assert [entry[:2] for entry in actual] == [entry[:2] for entry in expected]
    np.testing.assert_allclose(
        [entry[2] for entry in actual], [entry[2] for entry in expected], rtol=1e-12
    )


def test_saved_model_loads_without_join_within_broadcast_limit(
    spark, corpus, broadcast_limit, tmp_path
):
    store = Store(spark, str(tmp_path))
    _, (model,) = fit_models(corpus, Nmf(3, max_passes=1))
    saved.save_topic_model(store, model, corpus.vocabulary)
    broadcast_limit(10_000)
    assert not any(
        "SortMergeJoin" in dict(plan)
        for plan in capture_query_plans(spark, lambda: saved.load_topic_model(store))
    )
    broadcast_limit(2_000)
    loaded = saved.load_topic_model(store).factors
    assert isinstance(loaded, factors.TableFactors) and rows_of(
        loaded.table()
    ) == rows_of(model.factors.table())


def test_derived_factors_are_not_checkpointed(spark, long_tailed, broadcast_limit):
    broadcast_limit(300)
    factor_expr = expr("array_repeat(double(length(term)), 15)")
    vocabulary = long_tailed.vocabulary
    checkpoint_bytes = measure_checkpoint_bytes(
        spark, lambda: factors.derive_factors(factor_expr, Lda(15), vocabulary)
    )
    assert checkpoint_bytes < 8 * 15 * vocabulary.terms.count() / 2


def test_sparse_left_join_matches_left_join_without_shuffling_unmatched_rows(
    spark, broadcast_limit
):
    left_df = spark.range(2_000, numPartitions=1).selectExpr(
        "nullif(id DIV 2, 7) AS key", "id"
    )
    right_df = make_df(
        spark,
        "key bigint, extra string",
        [(3, "a"), (3, "b"), (500, "c"), (None, "d"), (-1, "e")],
    )
    for limit in (10_000, 0):
        broadcast_limit(limit)
        joined = lookup.sparse_left_join(left_df, right_df, "key")
        assert rows_of(joined) == rows_of(left_df.join(right_df, "key", "left"))
        assert max(joined.rdd.glom().map(len).collect()) > 1_700


def test_large_tagger_does_not_shuffle_texts_without_rare_words(
    spark, reports, lexicon, broadcast_limit
):
    rare_suffix_articles = make_articles(
        spark, ["We bathe in Poland" + ", the Lahore and Lahore" * 50]
    )
    tagger = ProperNounTagger.fit(reports.union(rare_suffix_articles), lexicon)
    detail_expr = "IF(id = 0, 'Rain hit Town7 and Finland', 'Crews reached Lahore and the Lahore') AS detail"
    articles = spark.range(600, numPartitions=2).selectExpr(
        "id AS article_id", "int(id DIV 300) AS read_by", detail_expr
    )
    expected = rows_of(tagger.tag(articles, lexicon))
    broadcast_limit(1_500)
    tagged = rows_of(
        tagger.tag(articles, lexicon).withColumn("tagged_by", spark_partition_id())
    )
    assert [row[:-1] for row in tagged] == expected
    assert sum(row[1] == row[-1] for row in tagged) > 0.9 * len(tagged)


def test_evaluation_pass_does_not_update_factors(spark, corpus, broadcast_limit):
    broadcast_limit(5_000)
    blocks, (model,) = fit_models(corpus, Nmf(3, max_passes=1))
    plans = capture_query_plans(spark, lambda: TopicModel.fit(blocks, model.factors))
    assert not any("sum(sums" in details for plan in plans for _, details in plan)
    assert TopicModel.fit(blocks, model.factors).factors is model.factors


def test_converting_to_broadcast_factors_does_not_checkpoint(
    spark, corpus, broadcast_limit
):
    broadcast_limit(10_000)
    _, (model,) = fit_models(corpus, Lda(10, max_passes=1))
    assert (
        measure_checkpoint_bytes(
            spark, lambda: model.factors.convert(Lda(2), lambda values: values[:2])
        )
        == 0
    )
    converted = model.factors.convert(Lda(2), lambda values: values[:2])
    assert [type(model.factors), type(converted)] == [
        factors.TableFactors,
        factors.BroadcastFactors,
    ]
    assert rows_of(converted.table()) == [
        (term, values[:2]) for term, values in rows_of(model.factors.table())
    ]
