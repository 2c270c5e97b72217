"""Intermediate tables in the shared folder, a stable split of documents by id, and bounded samples."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from site_census.session import shared_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared root and read it back.

    Later steps then restart from files when an executor is lost, and Spark
    knows the table's true size when it chooses a join.
    """
    path = f"{shared_root(df.sparkSession)}/llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(key: Column, folds: int) -> Column:
    """Fold number of a row: CRC-32 of the key's text, modulo ``folds``; a null key is in fold 0."""
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(0)).cast("int")


def bounded_sample(texts: DataFrame, rows: int, most_bytes: int, seed: int) -> DataFrame:
    """At most ``rows`` different rows of ``texts``, drawn by a hash of all their columns, to train on in one process.

    Texts of every length are drawn.  Only where those drawn hold more than
    ``most_bytes`` together are the longest left out.
    """
    drawn = stored(texts.withColumn("draw", F.xxhash64(*texts.columns, F.lit(seed))).dropDuplicates(["draw"]), "sample")
    sizes = drawn.select("draw", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")).orderBy("draw").limit(rows)
    kept = sizes.withColumn("held", F.sum("size").over(Window.orderBy("size", "draw"))).where(F.col("held") <= most_bytes)
    return drawn.join(F.broadcast(kept.select("draw")), "draw", "left_semi").drop("draw")
