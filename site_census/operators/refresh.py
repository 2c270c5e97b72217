"""Compare and merge a fresh build of the inventory with the stored one.

Both sides are cut to one row per domain, where names that differ only in case
are one domain.  They then meet in a single full join on the lower-cased name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from site_census.operators.domains import first_rows
from site_census.sources.loads import normalize_name

# Columns in which two builds may differ without a change of the domain itself.
NOT_COMPARED = ("domain", "count")


def _text(df: DataFrame, column: str) -> Column:
    """The column as inventory text; booleans are True and False."""
    value = F.col(f"`{column}`")
    if isinstance(df.schema[column].dataType, BooleanType):
        value = F.initcap(value.cast("string"))
    return value.cast("string").alias(normalize_name(column))


def one_per_domain(rows: DataFrame, order: list[str]) -> DataFrame:
    """``key``, the lower-cased domain, and ``row``, the first of its rows in ``order`` with every value as text."""
    values = F.struct(*[_text(rows, c) for c in rows.columns if c not in order])
    return first_rows(rows.select(F.lower("domain").alias("key"), values.alias("row"), *order), "key", order).select("key", "row")


def _both(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    return stored.withColumnRenamed("row", "stored").join(fresh.withColumnRenamed("row", "fresh"), "key", "full")


def merged_inventory(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Each domain's fresh row where there is one, else its stored row; ``origin`` says which.

    Both arguments come from :func:`one_per_domain`.  Rows are taken whole, so a
    fresh NULL replaces a stored value.
    """
    columns = stored.schema["row"].dataType.names
    is_fresh = F.col("fresh").isNotNull()
    return _both(stored, fresh).select(
        *[F.when(is_fresh, F.col("fresh")[c]).otherwise(F.col("stored")[c]).alias(c) for c in columns],
        F.when(is_fresh, F.lit("fresh")).otherwise(F.lit("stored")).alias("origin"),
    )


def _comparable(row: str, column: str) -> Column:
    """A value as it is compared: NULL is '', and 1 and 0 are spellings of True and False."""
    value = F.coalesce(F.col(row)[column], F.lit(""))
    if column == "securedns_delegationsigned":
        return F.when(value == "1", F.lit("True")).when(value == "0", F.lit("False")).otherwise(value)
    return value


def inventory_changes(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """New and missing domains, and every changed field of the others: ``domain, change, field, stored_value, fresh_value``."""
    compared = [c for c in stored.schema["row"].dataType.names if c not in NOT_COMPARED]
    null = F.lit(None).cast("string")

    def change(kind: str, field: str, old: Column, new: Column) -> Column:
        return F.struct(F.lit(kind).alias("change"), F.lit(field).alias("field"), old.alias("stored_value"), new.alias("fresh_value"))

    fields = F.array_compact(F.array(*[
        F.when(_comparable("stored", c) != _comparable("fresh", c), change("changed", c, F.col("stored")[c], F.col("fresh")[c]))
        for c in compared
    ]))
    found = (
        F.when(F.col("stored").isNull(), F.array(change("new", "", null, null)))
        .when(F.col("fresh").isNull(), F.array(change("missing", "", null, null)))
        .otherwise(fields)
    )
    return _both(stored, fresh).select(F.col("key").alias("domain"), F.inline(found))
