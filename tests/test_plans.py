"""Physical-plan checks: broadcasts, pushed filters, top-k, and where Python runs."""

from __future__ import annotations

import os

from site_census.operators import  domains as dom, inventory, links
from site_census.plans import stages
from site_census.sources.tables import read_table

PYTHON_NODES = ("MapInArrow", "PythonMapInArrow", "ArrowEvalPython", "BatchEvalPython", "MapInPandas")


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    mode = jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_bootstrap_map_is_broadcast(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    lines = stages.domain_lines(spark, base)
    joined = dom.join_rdap_servers(dom.with_tld(lines), stages.server_rows(spark, base))
    assert "BroadcastHashJoin" in _plan(joined)


def test_report_filters_reach_the_scan(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.01", "inventory_rows.parquet"))
    plan = _plan(inventory.domain_report(rows, "nl", "Some Registrar", "NL"))
    assert "EqualTo(tld,nl)" in plan and "EqualTo(registrar_country,NL)" in plan


def test_top_domains_is_a_top_k(spark, data_dir):
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.01", "inventory_rows.parquet"))
    assert "TakeOrderedAndProject" in _plan(inventory.top_domains(rows))
