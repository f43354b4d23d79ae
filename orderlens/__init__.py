"""Order-desk analytics on Spark.

Turns a CRM's order audit log (nested before-and-after change records, delivered page by page)
into a keyed table of status changes, credits each change to the responsible operator and
reports per-operator performance: orders taken, approvals, refusals, cross-sells, revenue,
buyout rate and talk time. Every job is a Spark DataFrame plan.
"""

from orderlens.config import KpiConfig

__all__ = ["KpiConfig"]
