"""Published daily reports: the files that managers read, and figures that changed afterwards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.operators.change_store import status_change_rows
from orderlens.operators.credit import credit_responsible
from orderlens.operators.kpis import kpi_ratios, kpi_totals
from orderlens.plans.inputs import Inputs
from orderlens.plans.operator_reports import daily_operator_kpis
from orderlens.sources.daily_export import read_daily_reports, write_daily_reports
from orderlens.sources.export import logs_table
from orderlens.sources.log_pages import delivering_fetches
from orderlens.sources.store import TableStore

RESTATED = ["orders_taken", "approved", "approved_sum", "talk_minutes"]


def operator_day_report_export(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Write the daily operator report as one CSV file per day and return the records read back."""
    path = path or f"{TableStore.for_session(spark).workspace('operator_day_report').root}/csv"
    return read_daily_reports(spark, write_daily_reports(daily_operator_kpis(spark, sf_dir), path))


def logs_table_export(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Write the credited change table as Parquet in the layout of the first logs table, and return what was written."""
    path = path or f"{TableStore.for_session(spark).workspace('logs_table').root}/logs"
    exported = logs_table(Inputs(spark, sf_dir).credited())
    exported.write.parquet(path)
    return spark.read.schema(exported.schema).parquet(path)


def report_restatements(spark: SparkSession, sf_dir: str, published_hour: int = 3) -> DataFrame:
    """Operator days whose figures differ from those published at ``published_hour`` after the day ended.

    A copy of a change was in its day's published report if it had been delivered by then and no newer
    copy had. One window over each change's copies finds that copy and the current one, so both versions
    come from a single pass over the records.
    """
    inputs = Inputs(spark, sf_dir)
    fetched = delivering_fetches(inputs.log_pages).withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))
    records = inputs.change_records.join(fetched, ["batch_seq", "page_number"], "left")
    rows = credit_responsible(status_change_rows(records, {"delivered_at": F.col("fetched_at")}))
    newest_first = Window.partitionBy("id").orderBy(F.desc("arrival"))
    newer = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    published_at = F.date_add("day", 1).cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(published_hour))
    superseded = F.coalesce(F.col("newer_at") <= published_at, F.lit(False))
    versions = F.array_compact(
        F.array(
            F.when(F.col("copy") == 1, "current"),
            F.when((F.col("delivered_at") <= published_at) & ~superseded, "published"),
        )
    )
    copies = (
        rows.withColumn("day", F.to_date("created_at"))
        .withColumn("copy", F.row_number().over(newest_first))
        .withColumn("newer_at", F.min("delivered_at").over(newer))
        .withColumn("version", F.explode(versions))
    )
    figures = kpi_ratios(kpi_totals(copies, ["day", "user_id", "version"]))
    both = figures.groupBy("day", "user_id").agg(
        *(F.max(F.when(F.col("version") == v, F.col(m))).alias(f"{v}_{m}") for m in RESTATED for v in ("published", "current"))
    )
    return both.filter(reduce(lambda a, b: a | b, (~F.col(f"published_{m}").eqNullSafe(F.col(f"current_{m}")) for m in RESTATED)))
