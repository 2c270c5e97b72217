"""Session construction and the shared folder that jobs write to.

Jobs cut long lineages with ``DataFrame.checkpoint()`` and write stage tables
into the shared folder that the cluster names in ``spark.checkpoint.dir``.
A local session that names none (a laptop, a test) uses one under
``spark.sql.warehouse.dir``; on a cluster that is an error.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from site_census.sources.tables import table_location


def build_session(
    master: str | None = "local[8]",
    app_name: str = "site_census",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    ``checkpoint_dir`` is used only when the session does not already name a
    shared folder in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir and not configured and spark.sparkContext.getCheckpointDir() is None:
        # Only where the cluster names no shared folder (a laptop, a test run).
        spark.sparkContext.setCheckpointDir(checkpoint_dir.rstrip("/") + "/checkpoints")
    ensure_checkpoint_dir(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stage tables."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/site_census"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the context's checkpoint folder at the shared root if unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(spark) + "/checkpoints")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def source_digest(source: str) -> str:
    """Short, stable name for an input location, used to key outputs."""
    return hashlib.sha1(source.encode("utf-8")).hexdigest()[:16]


def table_path(spark: SparkSession, name: str, source: str) -> str:
    """A new location for stage table ``name`` built from input ``source``; earlier results stay readable."""
    return f"{shared_root(spark)}/tables/{name}/{source_digest(source)}/{uuid.uuid4().hex}"


def save_table(
    df: DataFrame,
    name: str,
    source: str,
    partition_by: list[str] | None = None,
    max_records_per_file: int | None = None,
) -> DataFrame:
    """Write ``df`` as stage table ``name``, in a folder of its own for each run, and read it back.

    Reading the written table back gives downstream work a short lineage and
    lets a lost executor recompute from files instead of from the raw inputs.
    """
    spark = df.sparkSession
    path = table_path(spark, name, source)
    writer = df.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path).select(*df.columns)


# ------------------------------------------------------------ stage reuse ---

# Location of each stage table built in this process, by session, stage and input version.
_built: dict[tuple[str, str, str, str], str] = {}


def input_version(spark: SparkSession, base: str, tables: list[str]) -> str:
    """Digest of the name, length and modification time of every file of the input ``tables``.

    Spark lists the files; none is opened.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load([table_location(base, name) for name in tables])
        .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file"))
    )
    n, total = files.agg(F.count("file"), F.sum("file")).first()
    return f"{n}-{total}"


def reuse_stage(
    spark: SparkSession, name: str, base: str, tables: list[str], build: Callable[[], DataFrame]
) -> DataFrame:
    """Stage table ``name`` of ``base``, built once per session and again when an input file changes.

    Every build has a folder of its own, so what an earlier call returned stays readable.
    """
    key = (spark.sparkContext.applicationId, name, base, input_version(spark, base, tables))
    if key not in _built:
        path = table_path(spark, name, base)
        build().write.parquet(path)
        _built[key] = path
    return spark.read.parquet(_built[key])
