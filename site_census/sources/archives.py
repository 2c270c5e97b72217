"""Domain list archives: zip files whose members hold one domain per line.

Archives in a table's cells are unpacked one per task.  Archives that are files
may have any size: a first step reads only their directories, and then each
member is a task's own piece of work, which reads that member's range of the file.
Unpacking runs in ``mapInArrow`` with the standard ``zipfile`` module and streams
every member line by line, yielding bounded Arrow batches, so neither an archive
nor a large member ever sits in memory whole.
"""

from __future__ import annotations

import io
import sys
import zipfile
from collections.abc import Callable, Iterator
from itertools import islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = "archive string, member string, line_no bigint, domain string"
_ARROW_LINE_SCHEMA = pa.schema(
    [("archive", pa.string()), ("member", pa.string()), ("line_no", pa.int64()), ("domain", pa.string())]
)
_BATCH_ROWS = 8192

# The unpacking functions run on executors; shipping them by value means the
# executors need only pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """All ``*.zip`` files under ``path`` (nested folders included) as binary rows.

    Returns ``path, modified_at, size_bytes, content``: the shape of a table of
    archives, so both sources feed :func:`archive_lines`.
    """
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .load(path)
        .selectExpr("path", "modificationTime AS modified_at", "length AS size_bytes", "content")
    )


def open_file(path: str) -> BinaryIO:
    """Open a local file or a URI that pyarrow knows (``hdfs``, ``s3``, ``s3a``, ``gs``, ``abfs``) for reads at any place."""
    scheme, found, rest = path.partition(":/")
    if not found or scheme == "file":
        return open("/" + rest.lstrip("/") if found else path, "rb")
    system, name = fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:/{quote(rest)}")
    return system.open_input_file(name)


def _lines_of(archive: str, zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[tuple[str, str, int, str]]:
    with zf.open(info) as raw:
        # newline="" splits at LF, CRLF and CR and keeps the endings.
        text = io.TextIOWrapper(raw, encoding="utf-8", errors="ignore", newline="")
        for line_no, line in enumerate(text, start=1):
            domain = line.strip()
            if domain:
                yield archive, info.filename, line_no, domain


def _member_lines(archive: str, data: bytes) -> Iterator[tuple[str, str, int, str]]:
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        for info in zf.infolist():
            if not info.is_dir():
                yield from _lines_of(archive, zf, info)


def _line_batches(lines: Iterator[tuple[str, str, int, str]]) -> Iterator[list[pa.Array]]:
    """Columns of up to ``_BATCH_ROWS`` lines at a time."""
    while rows := list(islice(lines, _BATCH_ROWS)):
        yield [pa.array(c, t.type) for c, t in zip(zip(*rows), _ARROW_LINE_SCHEMA)]


def archive_members(spark: SparkSession, path: str, open_archive: Callable[[str], BinaryIO] = open_file) -> DataFrame:
    """Members of all ``*.zip`` files under ``path``: ``archive, entry, member, packed_bytes``.

    ``entry`` is the place in the archive's directory, as names may repeat there.
    Spark lists the files, and of each only the directory at its end is read.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["path"].to_pylist():
                with open_archive(archive) as file, zipfile.ZipFile(file) as zf:
                    found = [(i, m.filename, m.compress_size) for i, m in enumerate(zf.infolist()) if not m.is_dir()]
                if found:
                    entry, member, size = zip(*found)
                    yield pa.record_batch(
                        [pa.repeat(archive, len(found)), pa.array(entry, pa.int32()), pa.array(member), pa.array(size, pa.int64())],
                        names=["archive", "entry", "member", "packed_bytes"],
                    )

    files = read_archive_files(spark, path).select("path")
    return files.mapInArrow(index, "archive string, entry int, member string, packed_bytes long")


def archive_file_lines(spark: SparkSession, path: str, open_archive: Callable[[str], BinaryIO] = open_file) -> DataFrame:
    """Lines of all ``*.zip`` files under ``path``, as :func:`archive_lines` gives them, with members spread over the tasks.

    ``open_archive`` opens a path for reads at any place; executors call it.
    """

    def unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries: dict[str, list[int]] = {}
            for archive, entry in zip(batch["archive"].to_pylist(), batch["entry"].to_pylist()):
                entries.setdefault(archive, []).append(entry)
            for archive, wanted in entries.items():
                with open_archive(archive) as file, zipfile.ZipFile(file) as zf:
                    members = zf.infolist()
                    for entry in wanted:
                        for columns in _line_batches(_lines_of(archive, zf, members[entry])):
                            yield pa.RecordBatch.from_arrays(columns, schema=_ARROW_LINE_SCHEMA)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    members = archive_members(spark, path, open_archive).select("archive", "entry")
    return members.repartition(tasks, "archive", "entry").mapInArrow(unzip, LINE_SCHEMA)


def archive_lines(archives: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Every non-blank line of every member of every archive.

    ``archives`` has ``path`` and ``content`` (zip bytes).  Members are decoded
    as UTF-8 with invalid bytes dropped; lines end at LF, CRLF or CR and a
    missing final newline still ends the last line.  ``line_no`` is the 1-based
    line position in its member, blank lines counted; ``domain`` is the
    stripped line.  Case, repeats and header words are kept.  Each line also
    carries its archive's ``extra`` columns.  Archives are spread over the
    tasks first, since many of them may lie in one file of the table.
    """
    extra = extra or []

    def unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data = batch["content"][i].as_py()
                if data is None:
                    continue
                for columns in _line_batches(_member_lines(batch["path"][i].as_py(), data)):
                    repeated = [pa.repeat(batch[c][i], len(columns[0])) for c in extra]
                    yield pa.RecordBatch.from_arrays(columns + repeated, names=[*_ARROW_LINE_SCHEMA.names, *extra])

    schema = ", ".join([LINE_SCHEMA, *[f"{c} {archives.schema[c].dataType.simpleString()}" for c in extra]])
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path", "content", *extra).repartition(tasks, "path").mapInArrow(unzip, schema)
