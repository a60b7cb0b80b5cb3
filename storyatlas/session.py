"""Build a Spark session tuned for these jobs. The library also works with any other session."""

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Enrichment generates more classes than the default codegen cache holds, and every micro-batch needs them.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Streaming queries and some joins run in cloned sessions, which would otherwise each recompile those classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets a sort-merge join reuse the sort order of a bucketed table's files instead of sorting again.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # The deduplication state (received message ids) can outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Clean up unreferenced checkpoints; a long-running stream creates new ones in every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "storyatlas", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Precedence is ``settings``, then ``spark-submit``, then the recommended settings."""
    overrides = SparkConf(loadDefaults=False).setAll(list((settings or {}).items()))
    # Settings from spark-submit are visible only after Python has connected to the JVM.
    SparkContext._ensure_initialized(conf=overrides)
    conf = SparkConf().setAll(overrides.getAll())
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.appName(name).config(conf=conf).getOrCreate()
