"""Loading of months that a few misfiled arrivals would make fail.

Each line goes to the month it arrived in, whichever extract it came with, so a line in
the wrong extract no longer holds back the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators.staging import FACT_TABLE_SQL, STAGED_LINE_COLUMNS, keep_first, prepare_lines, to_facts
from wayfarer.sinks.catalog import Warehouse, load_entries, prepare, replace_table
from wayfarer.sources.extracts import with_extract_period
from wayfarer.workspace import save_for_run

ARRIVAL = ["arrival_year", "arrival_month"]


def _rejected(lines: DataFrame, reason) -> DataFrame:
    return lines.select("extract_file", "cicid", "admnum", reason.alias("reason"))


def load_by_arrival(spark: SparkSession, extracts: DataFrame, wh: Warehouse) -> DataFrame:
    """Loads every line into the month it arrived in, replacing those months' facts.

    Of lines with one admission number the first of each extract counts, as in staging.
    Where several extracts give a month the same number, the month's own extract goes
    first, then that of the earliest period. Written beside the facts are ``rejected_lines``
    (no usable number, no arrival day, or a month without an extract) with their reason.
    Returned, and written as ``moved_lines``, is how many lines each extract gave to other months.
    """
    prepare(spark, wh)
    lines = prepare_lines(extracts)
    number = F.col("admnum").try_cast("long")
    usable = F.coalesce(number != 0, F.lit(False))
    kept = keep_first(lines.filter(usable), ["extract_file", "admnum"], [F.col("cicid").asc_nulls_last()])
    kept = kept.select("cicid", *STAGED_LINE_COLUMNS, F.year("arrival_date").alias("arrival_year"), F.month("arrival_date").alias("arrival_month"))
    # One row for each month that has an extract: names allow 1,200.
    names = with_extract_period(extracts.select("extract_file").distinct())
    months = names.selectExpr("period_year AS arrival_year", "period_month AS arrival_month", "true AS has_extract").filter("arrival_year IS NOT NULL").distinct()
    kept = save_for_run(with_extract_period(kept).join(F.broadcast(months), ARRIVAL, "left"), "lines-by-arrival")

    own = (F.col("period_year") == F.col("arrival_year")) & (F.col("period_month") == F.col("arrival_month"))
    order = [own.desc_nulls_last(), F.col("period_year").asc_nulls_last(), F.col("period_month").asc_nulls_last(), F.col("extract_file")]
    placed = save_for_run(keep_first(kept.filter("has_extract"), [*ARRIVAL, "admnum"], order), "placed-lines")
    load_entries(spark, to_facts(placed), wh)

    bad_key = _rejected(lines.filter(~usable), F.when(number == 0, "zero_key").otherwise("null_key"))
    no_month = _rejected(kept.filter("has_extract IS NULL"), F.when(F.col("arrival_date").isNull(), "no_arrival_day").otherwise("month_without_extract"))
    replace_table(bad_key.unionByName(no_month), f"{wh.immigration}.rejected_lines")
    moved = placed.filter(~F.coalesce(own, F.lit(False))).groupBy("extract_file", *ARRIVAL).agg(F.count("*").alias("lines"))
    replace_table(moved, f"{wh.immigration}.moved_lines")
    return spark.table(f"{wh.immigration}.moved_lines")


FACTS_BY_ARRIVAL_SQL = FACT_TABLE_SQL.replace("FROM passing_lines", "FROM placed_lines").replace("facts AS (", """placed_lines AS (
    SELECT * FROM kept_lines
    WHERE TRY_CAST(admnum AS BIGINT) IS NOT NULL
      AND EXISTS (SELECT 1 FROM raw_lines r WHERE r.period_year = year(arrival_date) AND r.period_month = month(arrival_date))
    QUALIFY row_number() OVER (PARTITION BY year(arrival_date), month(arrival_date), admnum
        ORDER BY CASE WHEN period_year = year(arrival_date) AND period_month = month(arrival_date) THEN 0 ELSE 1 END, period_year, period_month) = 1
),
facts AS (""") + "SELECT * FROM facts"
