"""The command line lists every job and writes a job's result."""

from __future__ import annotations

import os
import tempfile

from orderlens.__main__ import CLUSTER_DEFAULTS, jobs, main
from orderlens.operators.credit import credit_responsible
from orderlens.plans.inputs import Inputs
from tests.conftest import data_dir, spark_rows


def test_every_job_is_listed():
    names = jobs()
    for name in ("rebuild_report", "operator_kpis", "replay_load_history", "operator_sessions", "hourly_kpi_stream"):
        assert name in names
    assert names["operator_sessions"].__module__ == "orderlens.streaming.sessions"


def test_run_writes_csv(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="orderlens-cli-"), "kpis")
    saved = {key: spark.conf.get(key) for key in CLUSTER_DEFAULTS}
    try:
        assert main(["run", "operator_kpis", data_dir("sf0.001"), "--out", out, "--format", "csv"]) == 0
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    back = spark.read.option("header", True).csv(out)
    assert back.columns[:2] == ["role_name", "user_id"] and back.count() > 0


def test_crediting_is_idempotent(spark):
    store = Inputs(spark, data_dir("sf0.001")).store()
    once = credit_responsible(store)
    assert spark_rows(credit_responsible(once)) == spark_rows(once)
