"""Build a training stream from raw documents: language ID, near-duplicate removal, source mixing and BPE encoding.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
return the document columns. Every stage returns empty output for empty input, processes texts of any length
without truncation, and accepts extra columns with any name; the first three stages pass them through.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from storyatlas.execution import new_scratch_dir
from storyatlas.llm import bpe, jaccard_join, language, mixing
from storyatlas.llm.batches import sanitize_utf8
from storyatlas.llm.vocabulary import Vocabulary


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labelled documents, drop unidentifiable documents, and label the rest.

    Texts that are null, empty or contain no letters are dropped, as are ties between two languages. Rows with a
    null ``lang`` are excluded from training and get the predicted label. Duplicate rows get the same result.
    """
    return language.keep_identified(docs, language.fit(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Null ids sort last, and exactly one of any identical rows is kept. Null and empty texts never match other texts.
    """
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample dominant sources to temperature-scaled weights, keep the others in full, and interleave them all.

    A null source is treated as its own source, and text content is ignored. Duplicate rows and rows with equal or
    null ids are counted individually. Blocks scheduled at the same position are ordered by source name.
    """
    return mixing.mix(docs, mixing.compute_tempered_weights(docs))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether they decode back to that text.

    ``position`` records the mixing order so the training loop can sort by it. Null and empty texts produce no
    tokens, and duplicate rows are preserved.
    """
    return bpe.round_trip(mixing.with_positions(docs), Vocabulary.load()).select(
        "doc_id",
        "lang",
        "source",
        "position",
        "token_ids",
        size("token_ids").cast("bigint").alias("n_tokens"),
        (col("decoded") == sanitize_utf8("text")).alias("round_trips"),
    )


PIPELINE_STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("encode_texts", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to a scratch directory as Parquet and reading it back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scratch_dir = new_scratch_dir(spark)
    for name, stage in PIPELINE_STAGES:
        stage_df = stage(spark, docs, sf_dir)
        stage_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(stage_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs
