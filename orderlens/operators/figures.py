"""Daily operator figures that are kept current from what each load run changed.

A run adds the figures of the rows it brings and takes away those of the rows they replace. All figures are sums, so
nothing else is read but the stored figures of the days concerned. Every run leaves one version of the table in which
only the days whose figures changed have new files. Several runs can be caught up with at once; the versions are the same.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.config import DEFAULT, KpiConfig
from orderlens.functions.numbers import to_major_units
from orderlens.operators.change_store import status_change_rows
from orderlens.operators.credit import credit_responsible
from orderlens.operators.kpis import is_approved, is_cross_sell, is_taken, moves_into
from orderlens.sources.day_table import DayTable, day_name
from orderlens.sources.store import TableStore, hadoop_fs

COUNTS = ["changes", "orders_taken", "approved", "rejected", "trash", "cross_sells"]
# Sums with the number of values in them: without any, the sum is null.
SUMS = {"approved_minor": "decimal(38,2)", "talk_seconds": "bigint"}
TOTALS = [*COUNTS, *SUMS, *(f"{name}_values" for name in SUMS)]
GROUP = ["day", "user_id"]
FIGURES_DDL = (
    "day date, user_id bigint, " + ", ".join(f"{name} bigint" for name in COUNTS)
    + "".join(f", {name} {kind}, {name}_values bigint" for name, kind in SUMS.items()) + ", last_batch bigint"
)


def figures_table(store: TableStore) -> DayTable:
    return DayTable(store, "daily_figures", store.spark.createDataFrame([], FIGURES_DDL).schema, "day", "user_id")


def _values(rows: DataFrame, kept: list[str], cfg: KpiConfig) -> DataFrame:
    """The group of each row and what the row adds to it."""
    approved = is_approved(cfg)
    values = {
        "changes": F.lit(1),
        "orders_taken": is_taken(cfg).cast("int"),
        "approved": approved.cast("int"),
        "rejected": moves_into(cfg.rejected_status).cast("int"),
        "trash": moves_into(cfg.trash_status).cast("int"),
        "cross_sells": is_cross_sell(cfg).cast("int"),
        "approved_minor": F.when(approved, F.col("cart_total")).otherwise(F.lit(0).cast("decimal(18,2)")),
        "talk_seconds": F.col("duration"),
    }
    return rows.select(*kept, F.to_date("created_at").alias("day"), "user_id", *(value.alias(name) for name, value in values.items()))


def _signed_totals(values: DataFrame) -> DataFrame:
    """What rows with a ``sign`` (1 when a row appears, -1 when it goes) add to each group in each run (``batch``)."""
    sums = [F.coalesce(F.sum(F.col(name) * F.col("sign")), F.lit(0)).cast(SUMS.get(name, "bigint")).alias(name) for name in (*COUNTS, *SUMS)]
    filled = [F.sum(F.when(F.col(name).isNotNull(), F.col("sign")).otherwise(0)).alias(f"{name}_values") for name in SUMS]
    return values.groupBy(*GROUP, "batch").agg(*sums, *filled)


def effects_of_runs(records: DataFrame, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """The effects of all load runs in ``records`` on the figures, as if each had been loaded in its turn.

    A run's copy of a record counts from that run until the next run that delivers the record again.
    """
    rows = credit_responsible(status_change_rows(records)).withColumn("batch", F.col("arrival.batch_seq"))
    # Only what the figures need is sorted by id, and only once: the last copy in a run is followed by a copy of a later run.
    copies = _values(rows, ["id", "arrival", "batch"], cfg).withColumn("until", F.lead("batch").over(Window.partitionBy("id").orderBy("arrival")))
    last = copies.filter(F.col("until").isNull() | ~F.col("until").eqNullSafe(F.col("batch")))
    spans = F.array(F.struct(F.col("batch").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")))
    steps = last.withColumn("step", F.explode(spans)).filter(F.col("step.at").isNotNull())
    return _signed_totals(steps.withColumn("batch", F.col("step.at")).withColumn("sign", F.col("step.sign")))


def effects_of_load(changes: DataFrame, batch: int, cfg: KpiConfig = DEFAULT) -> DataFrame:
    """The effects of one load, from the rows it changed as they were (``old``) and are (``new``)."""
    sides = F.array(F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")), F.struct(F.lit(1).alias("sign"), F.col("new").alias("row")))
    rows = changes.select(F.explode(sides).alias("side")).filter(F.col("side.row").isNotNull()).select("side.sign", "side.row.*")
    return _signed_totals(_values(credit_responsible(rows), ["sign"], cfg).withColumn("batch", F.lit(batch).cast("long")))


def _figures() -> Column:
    """What readers see of a group; null when it has no rows."""
    sums = [F.when(F.col(f"{name}_values") > 0, F.col(name)).alias(name) for name in SUMS]
    return F.when(F.col("changes") > 0, F.struct(*COUNTS, *sums))


def catch_up(table: DayTable, effects: DataFrame) -> None:
    """Apply the effects of new runs, in order; each run that changes a figure adds a version of the table.

    ``last_batch`` is the latest run that created a row or changed one of its figures.
    """
    store, spark = table.store, table.store.spark
    effects = store.replace("figure_effects", effects)
    stored = table.read({r.day for r in effects.select(day_name(F.col("day")).alias("day")).distinct().collect()})
    steps = effects.withColumn("known", F.lit(None).cast("long")).unionByName(
        stored.withColumnRenamed("last_batch", "known").withColumn("batch", F.lit(-1).cast("long")))
    in_order = Window.partitionBy(*GROUP).orderBy("batch")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    totals = steps.select(*GROUP, "batch", "known", F.lead("batch").over(in_order).alias("until"), *(F.sum(t).over(so_far).alias(t) for t in TOTALS))
    shown = totals.withColumn("figures", _figures())
    changed = ~F.col("figures").eqNullSafe(F.lag("figures").over(in_order))
    dated = shown.withColumn("changed", changed & (F.col("batch") >= 0)).withColumn(
        "last_batch", F.max(F.when(F.col("changed"), F.col("batch")).otherwise(F.col("known"))).over(so_far))
    states = store.replace("figure_states", dated.drop("figures", "known"))

    # A day's new files hold all its groups, each as the last run up to then left it.
    runs = states.filter("changed").select(F.col("day").alias("run_day"), F.col("batch").alias("run")).distinct()
    in_force = (F.col("batch") <= F.col("run")) & (F.col("until").isNull() | (F.col("until") > F.col("run")))
    rows = states.filter("changes > 0").join(runs, F.col("day").eqNullSafe(F.col("run_day")) & in_force)
    # Dealt out by run and day: otherwise every task writes a file for each of them, and larger tables have more tasks.
    files = rows.select("run", day_name(F.col("day")).alias("day_name"), *table.schema.names).hint("rebalance", F.col("run"), F.col("day_name"))
    path = store.write(f"{table.name}_files", files, ["run", "day_name"])
    fs, root = hadoop_fs(spark, path)
    written = {run.getPath().getName(): {d.getPath().getName() for d in fs.listStatus(run.getPath()) if d.isDirectory()}
               for run in fs.listStatus(root) if run.isDirectory()}
    days = defaultdict(list)
    for r in runs.select("run", day_name(F.col("run_day")).alias("day")).collect():
        days[r.run].append(r.day)
    table.publish_all(
        ({day: f"{path}/run={run}/day_name={day}" for day in days[run] if f"day_name={day}" in written.get(f"run={run}", ())}, days[run])
        for run in sorted(days)
    )
    for scratch in ("figure_effects", "figure_states"):
        store.retire(scratch, keep=0)


def shown_figures(table: DayTable) -> DataFrame:
    """The figures as dashboards read them: day, user_id, the counts and sums, and last_batch."""
    seen = table.read().withColumn("figures", _figures())
    return seen.select(
        *GROUP, *COUNTS, to_major_units(F.col("figures.approved_minor")).alias("approved_sum"),
        F.col("figures.talk_seconds").alias("talk_seconds"), "last_batch")


def keep_figures(spark: SparkSession, records: DataFrame, store: TableStore) -> DataFrame:
    """Bring the figures in ``store`` up to date with all runs of ``records`` and return them."""
    table = figures_table(store)
    catch_up(table, effects_of_runs(records))
    return shown_figures(table)
