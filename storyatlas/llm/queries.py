"""Predefined queries that apply each operator to a full table in a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from storyatlas.execution import new_scratch_dir
from storyatlas.llm import bpe, language, mixing, sharding
from storyatlas.llm.jaccard_join import find_near_duplicate_groups
from storyatlas.llm.licenses import scan_licenses
from storyatlas.llm.line_dedup import dedup_lines
from storyatlas.llm.main_text import extract_main_text
from storyatlas.llm.permutation_index import PermutationIndex
from storyatlas.llm.token_counts import count_tokens
from storyatlas.llm.vocabulary import Vocabulary
from storyatlas.sources import filesystem

CONTEXT_WINDOW_TOKENS = 1_024
NUM_SHARDS = 24
NUM_FOLDS = 5
QUERY_ID_MODULUS = 100

_SMALL_TABLE_BYTES = 32 * 1024 * 1024


def read_and_repartition(
    spark: SparkSession, path: str, partition_key: str
) -> DataFrame:
    """Read a table for a map-only job. Small tables may be one row group, so they are repartitioned across cores."""
    df = spark.read.parquet(path)
    if filesystem.get_input_bytes(df) > _SMALL_TABLE_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, partition_key)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    return bpe.round_trip(
        read_and_repartition(spark, f"{data_dir}/documents.parquet", "doc_id"),
        Vocabulary.load(),
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mix that weights large sources by the square root of their size."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "source"
    )
    return mixing.schedule_mix(documents, mixing.compute_tempered_weights(documents))


def equal_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the document files into 24 equally sized shards and list the contents of the new layout."""
    old_layout = sharding.Layout.of_files(spark, f"{data_dir}/documents.parquet")
    new_layout = sharding.reshard(
        spark, old_layout, NUM_SHARDS, new_scratch_dir(spark)
    ).layout
    return new_layout.read(spark).select(
        "doc_id",
        sharding.row_size("text").alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed a 1,024-token context window."""
    counts = count_tokens(
        read_and_repartition(spark, f"{data_dir}/documents.parquet", "doc_id"),
        Vocabulary.load(),
    )
    return counts.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_WINDOW_TOKENS} AS over_limit",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fifth are marked ``held_out`` and excluded from training."""
    documents = read_and_repartition(
        spark, f"{data_dir}/documents.parquet", "doc_id"
    ).withColumn(
        "held_out", crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS == 0
    )
    model = language.fit(documents.filter("NOT held_out"))
    return language.identify(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(
        read_and_repartition(spark, f"{data_dir}/pages.parquet", "page_id")
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return find_near_duplicate_groups(
        spark.read.parquet(f"{data_dir}/documents.parquet"), count_links=False
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the positions of the matches."""
    scanned = scan_licenses(
        read_and_repartition(spark, f"{data_dir}/documents.parquet", "doc_id")
    )
    return scanned.select(
        "doc_id", size("matches").alias("n_matches"), "licenses", "matches"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines that occur in at least three documents.

    Returns each document's total and dropped line counts, and a digest of the remaining text.
    """
    return dedup_lines(
        read_and_repartition(spark, f"{data_dir}/documents.parquet", "doc_id")
    ).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped_lines)) AS n_dropped",
        "sha2(text, 256) AS kept_sha256",
    )


# DuckDB reference query for ``deduplicated_lines``. Assumes unique document ids.
DEDUPLICATED_LINES_SQL = r"""
WITH keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM (
        SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
    )
), common AS (
    SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 20
    GROUP BY line_key HAVING count(DISTINCT doc_id) >= 3
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (doc_id < keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (keeper IS NULL OR doc_id = keeper), ''))
        AS kept_sha256
FROM keyed LEFT JOIN common USING (line_key)
GROUP BY doc_id
"""

# Brute-force DuckDB reference query for ``near_duplicate_groups``. Assumes unique document ids.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 4, least(len(words), 1)) + 1), lambda i: array_to_string(words[i:i + 4], ' ')
    )) AS shingle
    FROM worded
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (
        SELECT l.doc_id AS a, r.doc_id AS b, count(*) AS common
        FROM shingles l JOIN shingles r ON l.shingle = r.shingle AND l.doc_id != r.doc_id
        GROUP BY ALL
    ) JOIN sizes l ON l.doc_id = a JOIN sizes r ON r.doc_id = b
    WHERE 100 * common >= 80 * (l.n_shingles + r.n_shingles - common)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT
    doc_id,
    n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes
"""
