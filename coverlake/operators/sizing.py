"""Scale the number of shuffle partitions with the row count.

Adaptive query execution coalesces small partitions, but never splits those of an aggregation or a
window. With the session's fixed partition count, their hash tables and sorts grow with the input.
"""

import math

from pyspark.sql import DataFrame, SparkSession

TASK_ROWS_SETTING = "spark.coverlake.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int | None:
    """Return the partition count for ``row_count`` rows, or None if the session defaults suffice."""
    num_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        num_partitions
        if num_partitions
        > min(shuffle_partitions, spark.sparkContext.defaultParallelism)
        else None
    )


def repartition_by_size(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for approximately ``row_count`` rows."""
    num_partitions = estimate_num_partitions(df.sparkSession, row_count)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )
