"""Mix sources to target weights by systematic sampling.

Every document of a source expects the same number of copies: the source's
target words over its words.  Laying these expectations end to end, from one
random offset, a document is taken once for each whole number its stretch
crosses.  Documents lie in order of size, so the words taken miss the target by
about one longest document at most.  Documents that weigh much against the target
are drawn first, and the others then expect what those leave.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from site_census.llm.tables import stored
from site_census.llm.text import WORD_PATTERN
from site_census.operators.ordering import global_rank
from site_census.sources.tables import read_table

# A document above this share of its source's target is drawn before the others.
LARGE_SHARE = 0.004


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(
    sources: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: float = 3
) -> DataFrame:
    """Add ``target`` to rows of ``source`` and ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    the total size.  A target stops at ``most_repeats`` times its source's
    size; what it gives up is shared again until no target is above.
    """
    ranked = global_rank(sources, [F.col("source").asc_nulls_last()])
    ranked = stored(
        ranked.withColumn(
            "weight",
            F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("rank") - 1) % len(weights) + 1).cast("int")),
        ).withColumn("most", F.col("source_size") * float(most_repeats)),
        "mix-sources",
    )
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:
        capped = F.col("most") < F.col("weight") * F.lit(share)
        row = ranked.agg(
            F.count(F.when(capped, 1)).alias("full"),
            F.sum(F.when(capped, F.col("most")).otherwise(0.0)).alias("held"),
            F.sum(F.when(~capped, F.col("weight"))).alias("open"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        full, share = row["full"], (total - row["held"]) / row["open"]
    return ranked.withColumn("target", F.least("most", F.col("weight") * F.lit(share))).drop("weight", "most", "rank")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (1, 2, 3),
    most_repeats: float = 3,
    seed: int = 17,
    id_col: str = "doc_id",
    size: Column | None = None,
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    ``size`` is a document's size, by default the words of its ``text``.
    Returns ``doc`` (a struct of the row's own columns), ``source``, ``size``, ``source_size``, ``target`` and ``copies``.  Null texts have size
    0, a null source is a source of its own, repeated rows count one by one,
    and an empty table gives no rows.  Reruns over the same rows agree.
    """
    # Rows may share id and size; a hash of all they hold gives them an order too.
    hashed = [F.col(f"`{f.name}`") for f in docs.schema if "map<" not in f.dataType.simpleString()]
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col(source_col).cast("string").alias("source"),
        (word_count(F.col("text")) if size is None else size).alias("size"),
        F.col(id_col).alias("id"),
        F.xxhash64(*hashed).alias("row_hash"),
    )
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.xxhash64("id", F.lit(seed)), F.col("id"), F.col("row_hash")]
    laid = stored(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc", "source", "size", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")),
        "mix-rows",
    )
    # Where each source starts within each part, and how many of its rows lie in earlier parts.
    parts = laid.groupBy("source", "part").agg(
        F.count(F.lit(1)).alias("n"), F.min("row").alias("first"), F.sum("size").alias("part_size")
    )
    parts = stored(parts, "mix-parts")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, most_repeats)
    starts = stored(
        parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .select(
            F.col("part").alias("of_part"), F.col("source").alias("of_source"), "before", "first", "source_size", "target",
            F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)).alias("expected"),
        ),
        "mix-starts",
    )
    placed = laid.join(
        starts, (F.col("part") == F.col("of_part")) & F.col("source").eqNullSafe(F.col("of_source"))
    ).withColumn("k", F.col("before") + F.col("row") - F.col("first"))

    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)

    def crossed(expected: Column) -> Column:
        """Whole numbers between the two ends of a document's stretch."""
        ends = [F.floor(offset + expected * n) for n in (F.col("k") + 1, F.col("k"))]
        # Rounding of large sums must not add a copy.
        return F.least(ends[0] - ends[1], F.ceil(expected)).cast("int")

    large = F.col("size") > LARGE_SHARE * F.col("target")
    left = F.first("target") - F.sum(F.when(large, crossed(F.col("expected")) * F.col("size")).otherwise(0))
    share = F.coalesce(F.try_divide(left, F.sum(F.when(large, 0).otherwise(F.col("size")))), F.lit(0.0))
    share = F.least(F.greatest(share, F.lit(0.0)), F.lit(float(most_repeats)))
    others = stored(placed.groupBy(F.col("source").alias("others_of")).agg(share.alias("others")), "mix-others")
    copies = crossed(F.when(large, F.col("expected")).otherwise(F.col("others")))
    return placed.join(others, F.col("source").eqNullSafe(F.col("others_of"))).select(
        "doc", "source", "size", "source_size", "target", copies.alias("copies")
    )


def take_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document's own columns, once for each copy taken."""
    return (
        mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("doc.*")
    )


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words that a mix with weights 1, 2, 3 takes from each document of ``documents``."""
    docs = read_table(spark, base, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("words"), F.xxhash64("text").alias("text_hash")
    )
    return mix_sources(docs, size=F.col("words")).select(
        "doc.doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
