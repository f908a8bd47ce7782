"""Erasing travellers from a warehouse, for good.

The admission numbers to erase are kept in a table of the warehouse, and every load leaves
them out. So a month that is loaded again from its raw lines doesn't bring them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.period import Period
from wayfarer.plans.pipeline import write_reports_for_months
from wayfarer.schemas import FACT_SCHEMA
from wayfarer.sinks.catalog import Warehouse, drop_month, load_entries, prepare, replace_table, without_erased
from wayfarer.sinks.files import write_staged_entries
from wayfarer.workspace import save_for_run

MONTH = ["arrival_year", "arrival_month"]


def _periods(months: DataFrame) -> list[Period]:
    return sorted({Period(int(r[0]), int(r[1])) for r in months.select(*MONTH).collect()})


def list_for_erasure(spark: SparkSession, wh: Warehouse, admissions: DataFrame) -> DataFrame:
    """Adds the column ``admnum`` to the warehouse's list of erased admissions; returns the whole list."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.erased_table} (admnum bigint) USING parquet")
    numbers = admissions.select(F.col("admnum").cast("long").alias("admnum")).filter("admnum is not null").distinct()
    new = save_for_run(numbers.join(spark.table(wh.erased_table), "admnum", "left_anti"), "new-erasures")
    new.write.insertInto(wh.erased_table)
    return spark.table(wh.erased_table)


def erase_staged(spark: SparkSession, wh: Warehouse, staging_dir: str) -> list[Period]:
    """Writes the staged copies that hold an erased admission again without it; returns their months."""
    staged = spark.read.schema(FACT_SCHEMA).parquet(f"{staging_dir.rstrip('/')}/*")
    periods = _periods(staged.join(spark.table(wh.erased_table), "admnum", "left_semi").select(*MONTH).distinct())
    for p in periods:
        month = staged.filter((F.col("arrival_year") == p.year) & (F.col("arrival_month") == p.month))
        write_staged_entries(save_for_run(without_erased(month, wh), "staged-rest"), staging_dir, p)
    return periods


def erase_admissions(spark: SparkSession, wh: Warehouse, admissions: DataFrame, staging_dir: str | None = None) -> DataFrame:
    """Erases the numbers in ``admissions.admnum`` from facts, monthly reports and, if given, staged copies.

    Only months that hold one of them are written again. A run that stopped is completed by
    the next one, which also writes the reports that it left behind. Returned are each
    month's fact rows before and how many of them went.
    """
    prepare(spark, wh)
    erased = list_for_erasure(spark, wh, admissions)
    facts = spark.table(wh.fact_table)
    marked = facts.select("admnum", *MONTH).join(erased.distinct().withColumn("gone", F.lit(True)), "admnum", "left")
    months = save_for_run(marked.groupBy(*MONTH).agg(F.count("*").alias("rows_before"), F.count("gone").alias("rows_erased")), "erased-rows")
    hit = months.filter("rows_erased > 0")

    # Noted before any fact goes, because afterwards nothing shows which reports are old.
    due = hit.select(*MONTH)
    if spark.catalog.tableExists(wh.reports_due_table):
        due = due.union(spark.table(wh.reports_due_table))
    due = save_for_run(due.distinct(), "reports-due")
    replace_table(due, wh.reports_due_table)

    if not hit.isEmpty():
        rest = facts.join(F.broadcast(hit.select(*MONTH)), MONTH, "left_semi")  # at most twelve months a year
        load_entries(spark, save_for_run(without_erased(rest, wh), "facts-left"), wh)
        for period in _periods(hit.filter("rows_before = rows_erased")):
            drop_month(spark, wh, period)
    if staging_dir:
        erase_staged(spark, wh, staging_dir)
    write_reports_for_months(spark, wh, _periods(due))
    replace_table(due.filter(F.lit(False)), wh.reports_due_table)
    return months.select(*[F.col(f"arrival_{x}").cast("int").alias(f"period_{x}") for x in ("year", "month")], "rows_before", "rows_erased")
