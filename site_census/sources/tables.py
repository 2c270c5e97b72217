"""Reading the input tables of an inventory folder.

An inventory folder holds one Parquet table per input, named ``<name>.parquet``.
Readers are lazy: filters and column selections made later reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_location(base_dir: str, name: str) -> str:
    """Path of input table ``name`` in an inventory folder."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The input table ``name`` of the inventory folder ``base_dir``."""
    return spark.read.parquet(table_location(base_dir, name))
