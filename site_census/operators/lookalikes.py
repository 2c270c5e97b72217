"""Listed names that imitate a protected one by a slip of typing or another TLD.

Two stems are one slip apart when some spelling with a character left out, or the
spelling itself, is the same for both.  Names are therefore joined on those
spellings, so that no name is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from site_census.functions.text import strip


def plain_name(name: Column) -> Column:
    """The name stripped, in lower case and without one dot at its end."""
    return F.regexp_replace(F.lower(strip(name)), r"\.\z", "")


def stem(name: Column) -> Column:
    """What comes before the last dot, or the whole name without one."""
    return F.regexp_replace(name, r"\.[^.]*\z", "")


def _spellings(names: DataFrame, name: str) -> DataFrame:
    """Each name with its stem, and the stem's spellings with no character or one left out."""
    of = F.col("stem")
    shorter = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(of))), lambda i: F.concat(F.substring(of, 1, i - 1), of.substr(i + 1, F.length(of))))
    names = names.withColumn("stem", stem(F.col(name)))
    return names.withColumn("spelling", F.explode(F.array_distinct(F.concat(F.array(of), shorter))))


def slip(protected: Column, listed: Column) -> Column:
    """How the listed stem differs from the protected one: ``none``, ``added``, ``dropped``, ``replaced``, ``exchanged``, or null for more than a slip."""
    n, m = F.length(protected), F.length(listed)
    # Length of the common start; the rest behind the slip must be equal.
    places = F.sequence(F.lit(1), F.greatest(n, m) + 1)
    at = F.array_min(F.filter(places, lambda i: ~F.substring(protected, i, 1).eqNullSafe(F.substring(listed, i, 1)) | (i > F.least(n, m))))

    def rest(text: Column, skipped: int) -> Column:
        return text.substr((at + skipped).cast("int"), F.length(text))

    pair = (F.substring(protected, at, 1) == F.substring(listed, at + 1, 1)) & (F.substring(protected, at + 1, 1) == F.substring(listed, at, 1))
    return (
        F.when(protected == listed, "none")
        .when((m == n + 1) & (rest(protected, 0) == rest(listed, 1)), "added")
        .when((m == n - 1) & (rest(protected, 1) == rest(listed, 0)), "dropped")
        .when((m == n) & (rest(protected, 1) == rest(listed, 1)), "replaced")
        .when((m == n) & pair & (rest(protected, 2) == rest(listed, 2)), "exchanged")
    )


def lookalike_domains(listed: DataFrame, protected: DataFrame) -> DataFrame:
    """``protected_name, listed_name, slip, first_listed_at`` of every pair of different names at most one slip apart.

    ``listed`` has ``domain`` and ``modified_at`` of its archive, ``protected``
    has ``domain``.  Case, spaces around a name and repeats change nothing.
    """
    names = listed.select(plain_name(F.col("domain")).alias("listed_name"), "modified_at").where("listed_name != ''")
    names = names.groupBy("listed_name").agg(F.min("modified_at").alias("first_listed_at"))
    watched = protected.select(plain_name(F.col("domain")).alias("protected_name")).where("protected_name != ''").distinct()
    pairs = _spellings(watched, "protected_name").withColumnRenamed("stem", "protected_stem").join(_spellings(names, "listed_name"), "spelling")
    pairs = pairs.where("protected_name != listed_name").withColumn("slip", slip(F.col("protected_stem"), F.col("stem"))).where("slip IS NOT NULL")
    return pairs.select("protected_name", "listed_name", "slip", "first_listed_at").distinct()
