"""Distributed global ranking.

``row_number()`` over an un-partitioned window moves every row into one task.
Instead, rows are range-partitioned on the sort key, numbered inside each
task, and shifted by the sizes of all earlier tasks; only one count per task
travels to build the shifts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order_cols: list[str], rank_col: str = "rank", num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based, gap-free ``rank_col`` following ``order_cols`` (ties must not occur).

    Range partitioning sends equal keys to one task and keeps tasks ordered,
    so ``task offset + position inside the task`` is the global rank.
    """
    n = num_partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = df.repartitionByRange(n, *order_cols).withColumn("_task", F.spark_partition_id())
    local_w = Window.partitionBy("_task").orderBy(*order_cols)
    local = ranged.withColumn("_local", F.row_number().over(local_w) - 1)
    sizes = local.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"))
    shift_w = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("_task", F.coalesce(F.sum("_n").over(shift_w), F.lit(0)).alias("_shift"))
    return local.join(F.broadcast(shifts), on="_task", how="inner").select(
        *df.columns, (F.col("_shift") + F.col("_local")).cast("long").alias(rank_col)
    )
