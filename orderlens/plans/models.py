"""Outcome models and a staffing forecast, trained and scored with Spark ML.

Examples are built from grouped aggregates over each order's status changes (no window per
order), features use only the example row and earlier rows of the same order, and the models
are logistic regressions fitted on the cluster. Training uses examples before a cut-off date
and scores the rest, so the scores are honest out-of-time predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, TRIGGER_FEED
from orderlens.functions.ids import whole_long
from orderlens.functions.nested import has_category
from orderlens.operators.kpis import attach_users, is_approved
from orderlens.plans.inputs import Inputs
from orderlens.sources.store import ensure_checkpoint_dir

CUTOFF = "2024-11-01"

NUMERIC = [
    "log_total",
    "items",
    "has_cross",
    "hour",
    "weekend",
    "prior_changes",
    "hours_since_start",
    "log_duration",
    "no_duration",
    "by_trigger",
    "has_responsible",
    "approved_before",
    "reopened_before",
]


def _features(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("log_total", F.log1p(F.coalesce(F.col("cart_total").cast("double"), F.lit(0.0))))
        .withColumn("items", F.coalesce(F.size("new_category_ids"), F.lit(0)).cast("double"))
        .withColumn("has_cross", has_category(F.col("new_category_ids"), DEFAULT.cross_category).cast("double"))
        .withColumn("hour", F.hour("created_at").cast("double"))
        .withColumn("weekend", (F.weekday("created_at") >= 5).cast("double"))
        .withColumn("prior_changes", F.col("prior_changes").cast("double"))
        .withColumn("hours_since_start", F.timestamp_diff("SECOND", F.col("order_start"), F.col("created_at")) / 3600.0)
        .withColumn("log_duration", F.log1p(F.greatest(F.coalesce(F.col("duration"), F.lit(0)), F.lit(0)).cast("double")))
        .withColumn("no_duration", F.col("duration").isNull().cast("double"))
        .withColumn("by_trigger", (F.col("performer_kind") == TRIGGER_FEED).cast("double"))
        .withColumn("has_responsible", whole_long(F.col("new_resp_user_id")).isNotNull().cast("double"))
        .withColumn("approved_before", F.col("approved_before").cast("double"))
        .withColumn("reopened_before", F.col("reopened_before").cast("double"))
        .withColumn("from_status", F.coalesce(F.col("old_status_id").cast("string"), F.lit("none")))
        .fillna(0.0, subset=NUMERIC)
    )


def _fit_and_score(examples: DataFrame, time_col: str, cutoff: str, out_col: str) -> DataFrame:
    """Fit on examples before ``cutoff`` and return the later ones with their probability.

    The examples (one row per order) are checkpointed once, so fitting, indexing and scoring
    do not rebuild the keyed store and the per-order windows again and again.
    """
    ensure_checkpoint_dir(examples.sparkSession)
    data = _features(examples).checkpoint()
    boundary = F.lit(f"{cutoff} 00:00:00").cast("timestamp_ntz")
    train = data.filter(F.col(time_col) < boundary)
    score = data.filter(F.col(time_col) >= boundary)
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="from_status", outputCol="from_idx", handleInvalid="keep"),
            OneHotEncoder(inputCols=["from_idx"], outputCols=["from_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*NUMERIC, "from_vec"], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=100, standardization=True),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(score)
    return scored.withColumn(out_col, vector_to_array("probability")[1])


def _order_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return Inputs(spark, sf_dir).store_once.filter(F.col("order_id").isNotNull() & F.col("created_at").isNotNull())


def _examples(rows: DataFrame, entry: Column, outcome_aggs: list[Column]) -> DataFrame:
    """Each order's first row matching ``entry``, with facts about its earlier and later rows.

    No window per order: the entry point of each order comes from a grouped minimum, and the
    facts about earlier and later rows from one join of the rows with those entry points and a
    partially aggregated ``groupBy``, so an order with a huge history is still split across
    tasks before the shuffle.
    """
    key = F.struct("created_at", "id")
    entries = rows.filter(entry).groupBy("order_id").agg(F.min(key).alias("_entry"))
    marked = rows.join(entries, "order_id").withColumn("_key", key)
    before = F.col("_key") < F.col("_entry")
    queue = list(DEFAULT.queue_statuses)
    facts = marked.groupBy("order_id").agg(
        F.count_if(before).alias("prior_changes"),
        F.min("created_at").alias("order_start"),
        F.max((before & is_approved()).cast("int")).alias("approved_before"),
        F.max((before & F.coalesce(F.col("new_status_id").isin(queue), F.lit(False))).cast("int")).alias(
            "reopened_before"
        ),
        *outcome_aggs,
    )
    entry_rows = marked.filter(F.col("_key") == F.col("_entry")).drop("_key", "_entry")
    return entry_rows.join(facts, "order_id")


def _after() -> Column:
    return F.struct("created_at", "id") > F.col("_entry")


def approval_examples(rows: DataFrame) -> DataFrame:
    """Each order's first move into "in progress", labelled 1 when a later row approves it."""
    label = F.coalesce(F.max((_after() & is_approved()).cast("int")), F.lit(0)).cast("double").alias("label")
    return _examples(rows, F.col("new_status_id") == DEFAULT.in_progress_status, [label])


def buyout_examples(rows: DataFrame) -> DataFrame:
    """Each order's first shipment followed by payment (label 1) or return (label 0)."""
    ends = F.col("new_status_id").isin(DEFAULT.paid_status, DEFAULT.returned_status)
    outcome = F.min(F.when(_after() & ends, F.struct("created_at", "id", "new_status_id"))).alias("_outcome")
    examples = _examples(rows, F.col("new_status_id") == DEFAULT.shipped_status, [outcome])
    return (
        examples.filter(F.col("_outcome").isNotNull())
        .withColumn("label", (F.col("_outcome.new_status_id") == DEFAULT.paid_status).cast("double"))
        .drop("_outcome")
    )


def approval_propensity_model(spark: SparkSession, sf_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Chance that an order entering "in progress" is approved, for entries from ``cutoff`` on."""
    examples = approval_examples(_order_rows(spark, sf_dir))
    scored = _fit_and_score(examples, "created_at", cutoff, "p_approved")
    return scored.select("order_id", F.col("created_at").alias("entered_at"), "p_approved")


def buyout_propensity_model(spark: SparkSession, sf_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Chance that a shipped order is paid for rather than returned, for shipments from ``cutoff`` on."""
    examples = buyout_examples(_order_rows(spark, sf_dir))
    scored = _fit_and_score(examples, "created_at", cutoff, "p_paid")
    return scored.select("order_id", F.col("created_at").alias("shipped_at"), "p_paid")


def daily_volume_forecast(spark: SparkSession, sf_dir: str, horizon_days: int = 14, basis_weeks: int = 4) -> DataFrame:
    """Expected daily status changes and approvals per department for the next ``horizon_days``.

    Each department's history is a complete calendar (days without changes count as 0). The
    forecast for a future day is the mean of the same weekday over the last ``basis_weeks``
    weeks of history, a seasonal average that staffing plans can read directly. Work is keyed by
    (department, day), one row per calendar day and department; users without a department form one of
    their own, shown as null.
    """
    inputs = Inputs(spark, sf_dir)
    per_user = inputs.credited().filter(F.col("created_at").isNotNull()).groupBy(
        "user_id", F.to_date("created_at").alias("day")
    ).agg(F.count(F.lit(1)).alias("changes"), F.count_if(is_approved()).alias("approvals"))
    daily = attach_users(per_user, inputs.users()).groupBy("role_name", "day").agg(
        F.sum("changes").alias("changes"), F.sum("approvals").alias("approvals")
    )
    # The last day with any change, one value, sets where the forecast starts for every department.
    last_day = daily.agg(F.max("day")).first()[0]
    if last_day is None:
        return spark.createDataFrame(
            [], "role_name string, day date, weekday int, expected_changes double, expected_approvals double"
        )
    last = F.lit(last_day).cast("date")
    spans = daily.groupBy("role_name").agg(F.min("day").alias("first_day"))
    calendar = spans.select("role_name", F.explode(F.sequence("first_day", last)).alias("day"))
    counted = daily.withColumnsRenamed({"role_name": "_role", "day": "_day"})
    on_day = F.col("role_name").eqNullSafe(F.col("_role")) & (F.col("day") == F.col("_day"))
    full = calendar.join(counted, on_day, "left").fillna(0, subset=["changes", "approvals"])
    recent = full.filter(F.col("day") > F.date_sub(last, 7 * basis_weeks))
    profile = recent.groupBy("role_name", F.weekday("day").alias("weekday")).agg(
        F.avg("changes").alias("expected_changes"), F.avg("approvals").alias("expected_approvals")
    )
    future = spans.select(
        "role_name", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon_days))).alias("day")
    ).withColumn("weekday", F.weekday("day"))
    profile = profile.withColumnsRenamed({"role_name": "_role", "weekday": "_weekday"})
    same = F.col("role_name").eqNullSafe(F.col("_role")) & (F.col("weekday") == F.col("_weekday"))
    return future.join(profile, same, "left").select(
        "role_name",
        "day",
        (F.col("weekday") + 1).cast("int").alias("weekday"),
        F.coalesce("expected_changes", F.lit(0.0)).alias("expected_changes"),
        F.coalesce("expected_approvals", F.lit(0.0)).alias("expected_approvals"),
    )

