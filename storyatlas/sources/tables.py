"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from storyatlas.sources import filesystem

ARTICLES_SCHEMA = (
    "article_id bigint, source_path string, row_no int, header string, summary string, detail string, "
    "link string, category string, creation_date string, pic_url string, scraped_at timestamp"
)
ARCHIVE_FILES_SCHEMA = "file_path string, modified_at timestamp, file_text string"
FEED_MESSAGES_SCHEMA = "message_id bigint, sent_at timestamp, msg_value binary"
GAZETTEER_SCHEMA = "locations string, district string, province string"
LEMMAS_SCHEMA = "form string, lemma string"
STOP_WORDS_SCHEMA = "word string"

# Below this many bytes per core, a table may have too few row groups to use all cores.
_BYTES_PER_CORE = 32 * 1024 * 1024


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file or folder with a declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_text_table(
    spark: SparkSession, path: str, schema: str, partition_key: str
) -> DataFrame:
    """Read a table whose rows are expensive to process, repartitioning it across all cores if it is small.

    ``partition_key`` must be unique. A large table already has enough input splits and is not shuffled.
    """
    df = read_table(spark, path, schema)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, partition_key)
        if filesystem.get_input_bytes(df) < num_cores * _BYTES_PER_CORE
        else df
    )
