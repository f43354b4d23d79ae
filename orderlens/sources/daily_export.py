"""The daily operator report as spreadsheets: one CSV file per day, under the display labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schemas import REPORT, REPORT_COLUMNS, REPORT_LABELS

# Quotes are doubled, outer blanks stay, null is an empty field and empty text a quoted one.
_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _plain(field: T.StructField) -> Column:
    """Fractions as plain decimals without exponent or trailing zeros; other values as they are."""
    if not isinstance(field.dataType, T.DoubleType):
        return F.col(field.name)
    return F.regexp_replace(F.col(field.name).cast("decimal(38,4)").cast("string"), r"\.?0+$", "")


def write_daily_reports(report: DataFrame, path: str) -> str:
    """Write ``report`` (day and the report columns) as ``<path>/day=<day>/<one file>.csv``; returns ``path``.

    Each file lists its day's operators by orders taken, most first, then by user id. A day has one row
    per operator, so one task can write it.
    """
    rows = (
        report.repartition("day")
        .sortWithinPartitions("day", F.desc("orders_taken"), F.asc_nulls_first("user_id"))
        .select(*map(_plain, REPORT.fields), "day")
    )
    rows.toDF(*REPORT_LABELS, "day").write.partitionBy("day").options(**_FORMAT, emptyValue='""').csv(path)
    return path


def read_daily_reports(spark: SparkSession, path: str) -> DataFrame:
    """The records of all files with their day and ``line``, the position in the file from 1."""
    schema = T.StructType([*REPORT.fields, T.StructField("day", T.DateType())])
    # An unquoted empty field gets a mark that no text holds, so that it differs from quoted empty text.
    records = spark.read.schema(schema).options(**_FORMAT, nullValue="\0", emptyValue="", multiLine=True, mode="FAILFAST").csv(path)
    in_file = Window.partitionBy("day").orderBy("place")
    return records.withColumn("place", F.monotonically_increasing_id()).select(
        "day", F.row_number().over(in_file).alias("line"), *REPORT_COLUMNS
    )
