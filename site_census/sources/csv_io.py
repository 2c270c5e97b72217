"""Headered CSV at the edges of the pipeline, without losing information.

Spark's CSV defaults trim spaces when writing, read doubled quotes wrongly and
collapse ``''`` into NULL.  These settings keep every value: values holding a
delimiter, quote, line break or outer space are quoted, a quote inside a value
is doubled, NULL is written as an unquoted empty field and ``''`` as ``""``.  Reading uses a declared schema,
never inference, so ``01234`` and ``NA`` stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# A quoted empty field is read as this marker and then turned into ''; an
# unquoted empty field is NULL.  The marker is a lone NUL character.
_EMPTY_MARKER = "\u0000"

# Most rows of one file: values may hold line breaks, so a file is read by one task.
FILE_ROWS = 1_000_000

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_stage_csv(df: DataFrame, path: str, mode: str = "overwrite", quote_all: bool = False) -> None:
    """Write ``df`` as headered CSV under ``path`` (overwrite or append)."""
    (
        df.write.mode(mode)
        .options(**_COMMON)
        .option("quoteAll", "true" if quote_all else "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("maxRecordsPerFile", str(FILE_ROWS))
        .csv(path)
    )


def read_stage_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read headered CSV written by :func:`write_stage_csv` with ``schema``."""
    df = (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("emptyValue", _EMPTY_MARKER)
        .csv(path)
    )
    return df.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
