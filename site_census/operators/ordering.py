"""Ordering and ranking.

``global_rank`` numbers rows 1..n in a total order without gathering them into
one partition: the rows are range-partitioned and sorted, materialised, and
each row's rank is its position in its partition plus the number of rows in
all earlier partitions.  The per-partition counts are the only thing that
meets in one place, and there is one per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from site_census.session import checkpoint

_PARTITION_SHIFT = 1 << 33


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) so that ranks
    do not depend on partitioning.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpoint(df.repartitionByRange(parts, *order).sortWithinPartitions(*order))
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.col("_pid").cast("long") * F.lit(_PARTITION_SHIFT)
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(rank_col, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
        .drop("_pid", "_pos", "_offset")
    )


def rank_within(df: DataFrame, groups: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """1-based rank of each row within its group, by ``order``.

    Computed from one global rank over (groups, order): a row's rank in its
    group is its global rank minus the group's first global rank, plus one.
    A group holding most rows is still spread over many partitions.
    """
    ranked = global_rank(df, [F.col(g).asc_nulls_first() for g in groups] + order, "_global")
    starts = ranked.groupBy(*[F.col(g).alias(f"_g_{g}") for g in groups]).agg(F.min("_global").alias("_start"))
    cond = [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in groups]
    joined = ranked.join(starts, cond[0] if len(cond) == 1 else cond, "inner")
    return joined.withColumn(rank_col, F.col("_global") - F.col("_start") + 1).drop(
        "_global", "_start", *[f"_g_{g}" for g in groups]
    )
