"""From raw documents to token ids: filter, clean, de-duplicate, mix, encode.

Each stage takes (spark, docs, base) and returns the documents for the next one;
between stages they are written as Parquet and read again, so a lost executor
costs at most one stage.  ``base`` is the folder of the input tables, where the
quality classifier finds its labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from site_census.llm.byte_pairs import encode_documents, shared_vocabulary
from site_census.llm.mixing import mix_sources, take_copies
from site_census.llm.near_duplicates import near_duplicate_classes
from site_census.llm.quality_network import keep_good, learn_quality
from site_census.llm.repeated_lines import drop_repeated_lines
from site_census.llm.tables import stored
from site_census.llm.text import WORD_PATTERN
from site_census.llm.vocabulary import rank_file
from site_census.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and empty texts score alike, so they all stay or all go.
    """
    return keep_good(docs, learn_quality(spark, base))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take out passages that an earlier document has; a document of which nothing is left goes.

    ``n_chars`` follows the new text.  Documents that had no word before stay.
    """
    cleaned = drop_repeated_lines(docs).where((F.col("removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cleaned.select(
        *[(new[c] if c in new else F.col("doc").getField(c)).alias(c) for c in docs.columns]
    )


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each near-duplicate class, the one with the smallest id.

    An id may stand for several texts: each is a document of its own.  Rows that
    repeat both id and text become one; those without an id come last.
    """
    copy = F.xxhash64("doc_id", "text")
    key = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", copy.alias("copy"))
    classes = near_duplicate_classes(docs.select(key.alias("doc_id"), "text"))
    others = classes.where("doc_id != class_id").select(
        F.col("doc_id.doc_id").alias("other_id"), F.col("doc_id.copy").alias("other_copy")
    ).distinct()
    same = (copy == F.col("other_copy")) & F.col("doc_id").eqNullSafe(F.col("other_id"))
    return docs.join(others, same, "left_anti").dropDuplicates(["doc_id", "text"])


def mix_to_weights(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks.

    A document without words weighs nothing; it is taken as often as others of its source.
    """
    return take_copies(mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document; null and empty texts have none."""
    return encode_documents(docs, shared_vocabulary(spark, rank_file()))


STAGES = [
    ("quality", keep_good_documents),
    ("repeated_lines", remove_repeated_passages),
    ("near_duplicates", keep_one_of_each_class),
    ("mix", mix_to_weights),
    ("encode", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the ``documents`` table of ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), f"pipeline-{name}")
    return docs
