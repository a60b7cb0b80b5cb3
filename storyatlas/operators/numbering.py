"""Consecutive row numbering for DataFrames of any size."""

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, lit

from storyatlas.execution import materialize


def with_row_index(df: DataFrame, order_by: str, output_col: str) -> DataFrame:
    """Add ``output_col``, a consecutive zero-based row index ordered by the unique column ``order_by``.

    Rows are numbered within each range partition; only one summary row per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(order_by).selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS serial",
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("range_no").agg(count("*"), F.min("serial")).collect()
    )
    offsets, cumulative_count = {}, 0
    for partition_id, row_count, min_row_id in partition_stats:
        offsets[partition_id] = cumulative_count - min_row_id
        cumulative_count += row_count
    offset_array = [
        offsets.get(partition_id, 0)
        for partition_id in range(max(offsets, default=0) + 1)
    ]
    offset = from_json(lit(json.dumps(offset_array)), "array<bigint>")[col("range_no")]
    return sorted_df.select(*df.columns, (col("serial") + offset).alias(output_col))
