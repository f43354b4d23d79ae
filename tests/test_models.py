"""Outcome models meet their calibration and accuracy targets; the forecast follows its rule."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlens.plans import models, operator_reports
from orderlens.plans.inputs import Inputs
from orderlens.operators.kpis import attach_users
from tests.conftest import data_dir


@pytest.mark.parametrize(
    "job,examples,col",
    [
        (models.approval_propensity_model, models.approval_examples, "p_approved"),
        (models.buyout_propensity_model, models.buyout_examples, "p_paid"),
    ],
)
def test_models_are_calibrated_out_of_time(spark, job, examples, col):
    path = data_dir("sf0.01")
    scored = job(spark, path)
    labels = examples(models._order_rows(spark, path)).select("order_id", "label", "created_at")
    cutoff = F.lit(f"{models.CUTOFF} 00:00:00").cast("timestamp_ntz")
    train_mean = labels.filter(F.col("created_at") < cutoff).agg(F.avg("label")).first()[0]
    held_out = labels.filter(F.col("created_at") >= cutoff)
    assert scored.count() == held_out.count()
    r = scored.join(held_out, "order_id").agg(
        F.avg(col).alias("mean_p"),
        F.avg("label").alias("mean_y"),
        F.avg((F.col(col) - F.col("label")) ** 2).alias("brier"),
        F.avg((F.lit(train_mean) - F.col("label")) ** 2).alias("baseline"),
        F.min(col).alias("lo"),
        F.max(col).alias("hi"),
    ).first()
    assert 0.0 <= r.lo and r.hi <= 1.0
    assert abs(r.mean_p - r.mean_y) <= 0.03
    assert r.brier <= r.baseline + 0.01


def test_forecast_is_the_recent_weekday_mean(spark):
    path = data_dir("sf0.01")
    inputs = Inputs(spark, path)
    logs = attach_users(inputs.credited(), inputs.users()).select(
        "role_name", F.to_date("created_at").alias("day"), "old_status_id", "new_status_id"
    ).toPandas()
    logs["approved"] = (logs.old_status_id == 4) & (logs.new_status_id == 3)
    last = logs.day.max()
    got = models.daily_volume_forecast(spark, path).toPandas()
    assert len(got) == 14 * logs.role_name.nunique(dropna=False)
    for row in got.sample(10, random_state=1).itertuples():
        same_role = logs[(logs.role_name == row.role_name) if row.role_name is not None else logs.role_name.isna()]
        first = same_role.day.min()
        days = [d for d in pd.date_range(end=last, periods=28).date if d >= first and d.weekday() == row.day.weekday()]
        counts = [(same_role.day == d).sum() for d in days]
        approvals = [((same_role.day == d) & same_role.approved).sum() for d in days]
        assert abs(row.expected_changes - sum(counts) / len(days)) < 1e-9
        assert abs(row.expected_approvals - sum(approvals) / len(days)) < 1e-9


def test_top_operators_keep_ten_per_department(spark):
    path = data_dir("sf0.01")
    top = operator_reports.top_operators_by_department(spark, path).toPandas()
    assert top.groupby("role_name", dropna=False)["rank"].max().max() <= 10
