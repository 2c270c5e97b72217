"""Incremental stages on Structured Streaming.

Input tables are read as file streams (``readStream`` over Parquet files, in
file order, ``maxBytesPerTrigger`` at a time) and run with
``trigger(availableNow=True)``: each run processes what arrived since the
last one and stops.  Batches are bounded by size, as every batch has a cost of
its own, however small its files are.  Progress lives in the checkpoint, so a stopped or failed
run resumes where it left off and a rerun adds nothing.

A micro-batch writes a folder of its own, ``batch_id=<n>``; a replayed batch
replaces that folder, so a crash at any point neither loses nor doubles rows:

* **Keyed state** (audit outcomes, page counts, subdomain counts, registration
  fields, latest DNS captures): a streaming aggregation keeps one state row per
  key, and a batch writes only the keys it changed.  A reader takes each key's
  newest row.  Now and then a batch writes all keys, and readers start there.
* **Write once** (domain table): a batch writes the keys that no earlier batch has.
* **First copies** (look-up attempts): keys seen before are remembered in a RocksDB
  state store on the executors' disks, so a batch reads none of the earlier output.

State grows with the number of keys; for very many keys use the RocksDB state
store provider (``spark.sql.streaming.stateStore.providerClass``) everywhere.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

from site_census.operators import audit, dns, domains as dom, pages, rdap, subdomains
from site_census.session import checkpoint
from site_census.sources.archives import archive_lines

ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Bytes of files taken per micro-batch by default.
BYTES_PER_TRIGGER = 1 << 30


# ------------------------------------------------------------ file system ---


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Does ``path`` exist on the session's file system?"""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def generations(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the ``gen=<n>`` folders under ``root``."""
    if not path_exists(spark, root):
        return []
    fs, hpath = _fs(spark, root)
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("gen="):
            out.append(int(name[4:]))
    return sorted(out)


# ---------------------------------------------------------------- sources ---


def table_stream(spark: SparkSession, folder: str, name: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Stream the Parquet files of table ``name`` under ``folder``.

    Files named ``<name>.parquet`` (a single-file table) or held in a folder
    ``<name>.parquet/`` are both picked up, in arrival order.
    """
    single = f"{folder.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(single).schema
    fs, hpath = _fs(spark, single)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", str(bytes_per_trigger))
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(single)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


# ------------------------------------------------------------------ sinks ---


# Every so many batches, one writes all keys and readers skip what came before.
FULL_EVERY = 50


def batches(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """Rows written so far with their ``batch_id``."""
    if not path_exists(spark, output):
        return spark.createDataFrame([], StructType([*schema.fields, StructField("batch_id", LongType())]))
    return spark.read.schema(StructType([*schema.fields, StructField("batch_id", LongType())])).parquet(output)


def newest_rows(written: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row of the latest batch, from the last batch on that wrote all keys."""
    last = written.agg(F.max("batch_id")).first()[0] or 0
    rest = [c for c in written.columns if c not in (*keys, "batch_id")]
    newest = (
        written.filter(F.col("batch_id") >= last - last % FULL_EVERY)
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*rest), "batch_id").alias("_row"))
    )
    return newest.select(*keys, "_row.*").select(*[c for c in written.columns if c != "batch_id"])


def run_keyed_state(
    aggregated: DataFrame, finish: Callable[[DataFrame], DataFrame], output: str, checkpoint_dir: str,
    key: str | list[str] = "domain",
) -> DataFrame:
    """Run a streaming aggregation and return the newest row of every key.

    The aggregation runs in update mode, so a batch carries only the keys whose
    state changed.
    """
    spark = aggregated.sparkSession
    keys = [key] if isinstance(key, str) else list(key)
    schema = finish(aggregated).schema

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch)
        if batch_id and batch_id % FULL_EVERY == 0:
            earlier = newest_rows(batches(spark, output, schema).filter(F.col("batch_id") < batch_id), keys)
            same = reduce(and_, [earlier[k].eqNullSafe(rows[k]) for k in keys])
            rows = earlier.join(rows, same, "left_anti").unionByName(rows)
        rows.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    run_available(aggregated.writeStream.outputMode("update"), write, checkpoint_dir)
    return newest_rows(batches(spark, output, schema), keys)


def run_write_once(
    stream: DataFrame, build: Callable[[DataFrame, int], DataFrame], key: str, output: str, checkpoint_dir: str,
    schema: StructType,
) -> DataFrame:
    """Write the rows of keys that no earlier batch has written; each key is written once."""
    spark = stream.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        done = batches(spark, output, schema).filter(F.col("batch_id") < batch_id).select(key)
        build(batch, batch_id).join(done, key, "left_anti").write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    run_available(stream.writeStream, write, checkpoint_dir)
    return batches(spark, output, schema).drop("batch_id")


def run_first_copies(stream: DataFrame, key: str, output: str, checkpoint_dir: str) -> DataFrame:
    """Write the first row of every ``key`` to arrive, and return all written so far.

    Copies may arrive far apart: every key stays in the state store.
    """
    spark = stream.sparkSession
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, ROCKS_DB)
    try:
        run_available(
            stream.dropDuplicates([key]).writeStream,
            lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}"),
            checkpoint_dir,
        )
    finally:
        spark.conf.set(setting, before)
    return batches(spark, output, stream.schema).drop("batch_id")


def run_available(writer: DataStreamWriter, write: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    """Process the input that has arrived, batch by batch, and stop."""
    query = writer.option("checkpointLocation", checkpoint_dir).foreachBatch(write).trigger(availableNow=True).start()
    query.awaitTermination()


def current_generation(spark: SparkSession, root: str, reset: bool, needs_output: bool = True) -> str:
    """The ``gen=<n>`` folder to run in: a new one on reset or when output is lost."""
    gens = generations(spark, root)
    if not gens:
        return f"{root}/gen=0"
    last = f"{root}/gen={gens[-1]}"
    lost = needs_output and path_exists(spark, last + "/checkpoint") and not path_exists(spark, last + "/output")
    if reset or lost:
        return f"{root}/gen={gens[-1] + 1}"
    return last


# ----------------------------------------------------------------- stages ---


def audit_outcomes_stream(attempts: DataFrame, output: str, checkpoint_dir: str) -> DataFrame:
    """Per-domain audit outcome, updated in place as attempts arrive."""
    return run_keyed_state(audit.outcome_per_domain(attempts), audit.outcome_columns, output, checkpoint_dir)


def page_counts_stream(logs: DataFrame, output: str, checkpoint_dir: str) -> DataFrame:
    """Per-domain log page count (latest capture wins), updated as logs arrive."""
    return run_keyed_state(
        pages.latest_logs(logs), lambda b: b.select("domain", pages.log_page_count().alias("pages_count")), output, checkpoint_dir
    )


def subdomain_counts_stream(results: DataFrame, output: str, checkpoint_dir: str) -> DataFrame:
    """Per-domain subdomain count from finder output as it arrives."""
    return run_keyed_state(
        subdomains.source_counts(results),
        lambda b: subdomains.chosen_source(b).select("domain", "subdomain_count"),
        output,
        checkpoint_dir,
    )


def latest_dns_stream(responses: DataFrame, output: str, checkpoint_dir: str) -> DataFrame:
    """Latest capture of every DNS question, kept as resolver output arrives."""
    latest = responses.groupBy("qname", "qtype").agg(F.max(F.struct("captured_at", "stdout", "error")).alias("_l"))
    return run_keyed_state(
        latest, lambda b: b.select("qname", "qtype", "_l.stdout", "_l.error", "_l.captured_at"), output, checkpoint_dir,
        key=["qname", "qtype"],
    )


def profiles_from_latest(latest: DataFrame) -> DataFrame:
    """DNS profiles of every name that has an SOA question, from latest captures."""
    domains = latest.filter(F.col("qtype") == "SOA").select(F.col("qname").alias("domain"))
    return dns.dns_profile(domains, latest)


def registration_stream(responses: DataFrame, output: str, checkpoint_dir: str) -> DataFrame:
    """Registration fields per link, from its earliest saved attempt in whatever order attempts arrive."""
    return run_keyed_state(
        rdap.earliest_fields(responses), lambda b: b.select("rdap_link", *rdap.FIELDS_WITH_ADDRESS), output,
        checkpoint_dir, key="rdap_link",
    )


def throttle_flags_stream(responses: DataFrame, output: str, checkpoint_dir: str) -> DataFrame:
    """Running rate-limit counts over all attempts that have arrived.

    Only what the counts need of each attempt is kept.  They are made when the
    result is read, so an attempt that arrives late corrects all later ones.
    """
    attempts = responses.select("seq", "run_id", "rdap_link", "http_status")
    return rdap.flag_attempts(run_first_copies(attempts, "seq", output, checkpoint_dir))


DOMAIN_TABLE_SCHEMA = (
    StructType().add("domain", "string").add("count", "long").add("tld", "string").add("rdap", "string").add("rdap_link", "string")
)


def domain_links_stream(archives: DataFrame, servers: DataFrame, output: str, checkpoint_dir: str) -> DataFrame:
    """Domain table built as archives arrive; each domain is written once.

    ``count`` is the number of domain lines in all archives processed up to
    and including the batch that wrote the row.  The running total is kept in
    a small per-batch side table next to the output.
    """
    spark = archives.sparkSession
    totals = output.rstrip("/") + "_line_totals"

    def build(batch: DataFrame, batch_id: int) -> DataFrame:
        lines = checkpoint(archive_lines(batch, extra=["modified_at"]))
        n_batch = lines.count()
        # One folder per batch, overwritten on replay, so totals never double.
        spark.createDataFrame([(n_batch,)], "lines long").write.mode("overwrite").parquet(
            f"{totals}/batch_id={batch_id}"
        )
        done = spark.read.parquet(totals).filter(F.col("batch_id") <= batch_id)
        total = done.agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0]
        rows = dom.join_rdap_servers(dom.with_tld(lines), servers)
        rows = dom.with_rdap_link(rows.withColumn("count", F.lit(total).cast("long")))
        order = ["modified_at", "archive", "member", "line_no", "service_pos"]
        first = dom.first_rows(rows.select("domain", "count", "tld", "rdap", "rdap_link", *order), "domain", order)
        return first.select("domain", "count", "tld", "rdap", "rdap_link")

    return run_write_once(archives, build, "domain", output, checkpoint_dir, DOMAIN_TABLE_SCHEMA)
