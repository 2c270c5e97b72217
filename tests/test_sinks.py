"""Sources and sinks: zip files on disk, report export, table load and views."""

from __future__ import annotations

import datetime as dt
import io
import os
import tempfile
import zipfile

from site_census.operators import domains, inventory
from site_census.plans import queries
from site_census.session import shared_root
from site_census.sources import loads
from site_census.sources.archives import archive_file_lines, archive_lines, archive_members, open_file, read_archive_files


def test_archive_files_in_nested_folders(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(root, "2026-11", "deep"))
    for rel, text in (("a.zip", b"x.nl\ny.nl"), ("2026-11/deep/b.zip", b"z.nl\r\n")):
        with zipfile.ZipFile(os.path.join(root, rel), "w") as zf:
            zf.writestr("list.txt", text)
    with open(os.path.join(root, "notes.txt"), "w") as f:
        f.write("not an archive")
    files = read_archive_files(spark, root)
    got = sorted((os.path.basename(r["archive"]), r["line_no"], r["domain"]) for r in archive_lines(files).collect())
    assert got == [("a.zip", 1, "x.nl"), ("a.zip", 2, "y.nl"), ("b.zip", 1, "z.nl")]


def test_members_of_archive_files_are_read_by_ranges(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(root + "/with space/empty")
    members = [("a.txt", b"x.nl\r\n\n y.nl \nz\xff.nl"), ("deep/b.txt", b"\n".join(b"d%d.com" % i for i in range(20_000))), ("a.txt", b"again.nl"), ("none.txt", b"")]
    for name, kept in (("one.zip", members), ("with space/tw\u00f6 %20.zip", members[:2]), ("with space/empty/no.zip", [])):
        with zipfile.ZipFile(f"{root}/{name}", "w", zipfile.ZIP_DEFLATED) as zf:
            zf.mkdir("deep")
            for member, data in kept:
                zf.writestr(member, data)
    assert archive_members(spark, root).count() == 6
    whole = sorted(map(tuple, archive_lines(read_archive_files(spark, root)).collect()))
    assert len(whole) == 2 * 20_003 + 1
    assert sorted(map(tuple, archive_file_lines(spark, root).collect())) == whole

    most = 30_000  # less than the archive, more than its directory and any piece of a member

    def in_small_ranges(path):
        file = open_file(path)

        class Ranges(io.RawIOBase):
            def read(self, size=-1):
                data = file.read(size)
                assert len(data) <= most
                return data

            def seek(self, *place):
                return file.seek(*place)

            def tell(self):
                return file.tell()

            def seekable(self):
                return True

        return Ranges()

    assert os.path.getsize(root + "/one.zip") > most
    assert sorted(map(tuple, archive_file_lines(spark, root, in_small_ranges).collect())) == whole


def test_genuine_replacement_characters_stay_in_text_lists(spark):
    lines = [b"a\xff.nl", "b\ufffd.nl".encode(), "c\ue000b\ufffd\ue000a".encode() + b"\xe9.nl", b" \xc3 ", None]
    df = spark.createDataFrame([(x,) for x in lines], "value binary").selectExpr("CAST(value AS string) AS value")
    got = [r["domain"] for r in domains.domain_list(df).collect()]
    assert got == [x.decode("utf-8", "ignore") for x in lines[:3]]


def test_report_export_named_by_run_time_and_skipped_when_empty(spark):
    rows = spark.createDataFrame(
        [(1, "a.nl", "nl", "R", "NL"), (2, "b.com", "com", "S", "US")],
        "row_no bigint, domain string, tld string, registrar_name string, registrar_country string",
    )
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    when = dt.datetime(2026, 12, 1, 9, 30, 5)
    path = loads.export_report(inventory.domain_report(rows, "nl"), folder, when, prefix="domain_report")
    assert path.endswith("domain_report_20261201_093005") and os.path.isdir(path)
    assert loads.export_report(inventory.domain_report(rows, "zz"), folder, when, prefix="empty") is None
    assert not os.path.exists(os.path.join(folder, "empty_20261201_093005"))


def test_load_raw_data_replaces_table_and_registers_sorted_view(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    first = queries.load_raw_data(spark, base).count()
    again = queries.load_raw_data(spark, base)
    assert first == again.count() == again.select("domain").distinct().count()
    assert all(isinstance(v, str) or v is None for r in again.collect() for v in r)
    ordered = [r["domain"] for r in spark.table("sorted_raw_data").collect()]
    nl = [d for d in ordered if d.endswith(".nl")]
    assert ordered[: len(nl)] == sorted(nl) and ordered[len(nl):] == sorted(d for d in ordered if not d.endswith(".nl"))
    assert shared_root(spark)


def test_first_rows_of_names_that_differ_in_case(spark):
    rows = [("a.nl", 3, "x"), ("A.nl", 1, "y"), ("É.nl", 2, "z"), ("é.NL", 4, "w"), ("e.nl", 5, "v"), (None, 0, "u")]
    df = spark.createDataFrame(rows, "domain string, pos int, v string").repartition(4)
    first = domains.first_rows(df, "domain", ["pos"], ignore_case=True)
    assert first.schema == df.schema
    assert sorted(map(tuple, first.collect())) == [("A.nl", 1, "y"), ("e.nl", 5, "v"), ("É.nl", 2, "z")]
    assert domains.first_rows(df, "domain", ["pos"]).count() == 5


def test_raw_data_without_regard_to_case(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    exact = [r["domain"] for r in queries.load_raw_data(spark, base).collect()]
    found = [r["domain"] for r in queries.load_raw_data(spark, base, ignore_case=True).collect()]
    assert set(found) <= set(exact) and len(found) == len({d.lower() for d in exact})


def test_shared_stage_is_reused_and_rebuilt_when_input_changes(spark, data_dir):
    import shutil

    import pyarrow as pa
    import pyarrow.parquet as pq

    from site_census.plans import stages

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copyfile(os.path.join(data_dir, "sf0.001", "list_archives.parquet"), os.path.join(folder, "list_archives.parquet"))
    first = stages.domain_lines(spark, folder)
    again = stages.domain_lines(spark, folder)
    assert first.inputFiles() == again.inputFiles()
    n = first.count()
    # A second archive arrives: the table changes, so the stage is built anew.
    tbl = pq.read_table(os.path.join(folder, "list_archives.parquet"))
    extra = tbl.set_column(0, "path", pa.array(["extra/" + p for p in tbl.column("path").to_pylist()]))
    pq.write_table(pa.concat_tables([tbl, extra]), os.path.join(folder, "list_archives.parquet"))
    changed = stages.domain_lines(spark, folder)
    assert changed.inputFiles() != first.inputFiles()
    assert changed.count() == 2 * n


def test_normalize_for_load(spark):
    import pytest

    df = spark.createDataFrame(
        [("a.nl", 1.5, "x"), (None, 2.0, "y"), ("b.nl", float("nan"), "z")], "d string, s double, v string"
    ).toDF(" Domain Name ", "Score", "v")
    out = loads.normalize_for_load(df, "domain_name")
    assert out.columns == ["domain_name", "score", "v"]
    assert sorted(tuple(r) for r in out.collect()) == [("a.nl", "1.5", "x"), ("b.nl", None, "z")]
    with pytest.raises(ValueError):
        loads.normalize_for_load(df, "missing")
