"""Loading stage output into tables, and exporting reports.

``normalize_for_load`` prepares a stage table for a text-only SQL table (the
shape of the raw inventory table): clean column names, every value as text,
no NULL keys.  Tables are written as Parquet folders (or over JDBC when the
caller supplies connection settings); both replace any earlier table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from site_census.sources.csv_io import write_stage_csv

# Rows per insert batch of a table load.
LOAD_BATCH_ROWS = 100_000
REPORT_TIME_FORMAT = "%Y%m%d_%H%M%S"


def normalize_name(name: str) -> str:
    """Stripped, inner spaces as '_', lower-cased."""
    return name.strip().replace(" ", "_").lower()


def normalize_for_load(df: DataFrame, key: str) -> DataFrame:
    """Text columns with normalised names; rows with a NULL ``key`` dropped.

    NaN becomes NULL; a missing key column is an error.
    """
    names = [normalize_name(c) for c in df.columns]
    if key not in names:
        raise ValueError(f"key column {key!r} is missing; columns are {names}")
    cols = []
    for field, name in zip(df.schema.fields, names):
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.when(F.isnan(c), F.lit(None)).otherwise(c)
        cols.append(c.cast("string").alias(name))
    return df.select(*cols).filter(F.col(key).isNotNull())


def load_table(df: DataFrame, path: str, batch_rows: int = LOAD_BATCH_ROWS) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and read it back.

    Files hold at most ``batch_rows`` rows each, the unit of one insert.
    """
    df.write.mode("overwrite").option("maxRecordsPerFile", str(batch_rows)).parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def load_table_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str], batch_rows: int = LOAD_BATCH_ROWS
) -> None:
    """Drop and recreate ``table`` over JDBC and insert ``df`` in batches."""
    props = dict(properties)
    props.setdefault("batchsize", str(batch_rows))
    df.write.mode("overwrite").option("truncate", "false").jdbc(url, table, properties=props)


def read_table_jdbc(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], predicates: list[str] | None = None
) -> DataFrame:
    """Read a database table; filters applied later are pushed to the database."""
    if predicates:
        return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)


def report_name(prefix: str, run_time: dt.datetime) -> str:
    """``<prefix>_yyyyMMdd_HHmmss`` for a run time."""
    return f"{prefix}_{run_time.strftime(REPORT_TIME_FORMAT)}"


def export_report(df: DataFrame, folder: str, run_time: dt.datetime, prefix: str = "report") -> str | None:
    """Write ``df`` as headered CSV named after ``run_time``; nothing when empty.

    Returns the written location, or None when there was no row.
    """
    if df.isEmpty():
        return None
    path = f"{folder.rstrip('/')}/{report_name(prefix, run_time)}"
    write_stage_csv(df, path)
    return path
