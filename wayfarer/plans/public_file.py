"""A file of single admissions for outside researchers in which nobody stands out.

Equal rows are counted first, so that group sizes are worked out on few rows, and turned
back into rows at the end.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.cleaning import MISSING_SENTINEL
from wayfarer.operators.staging import FACT_TABLE_SQL
from wayfarer.plans.audits import expand_counts
from wayfarer.workspace import save_for_run

log = logging.getLogger(__name__)

GROUP = ["arrival_year", "arrival_month", "i94res", "i94visa", "gender", "age_band"]
HIDDEN = ["age_band", "i94res"]  # hidden in this order where a group is too small


def _counted(rows: DataFrame, n) -> DataFrame:
    """Equal rows as one with their number ``n``, and the number of rows in their group."""
    counts = rows.groupBy(*GROUP, "length_of_stay", "hidden").agg(n.alias("n"))
    return counts.withColumn("group_size", F.sum("n").over(Window.partitionBy(*GROUP)))


def public_rows(facts: DataFrame, k: int = 10) -> DataFrame:
    """One row per published admission, in groups of at least ``k``.

    Rows equal in month, residence, trip reason, gender and ten-year age band are a group.
    Rows of smaller groups lose first their age band, then their residence; those still in
    a smaller group are left out. A missing value equals another.
    """
    stay = F.when(F.col("length_of_stay") != MISSING_SENTINEL, F.col("length_of_stay"))
    rows = facts.withColumns({"age_band": (F.floor(F.col("i94bir") / 10) * 10).cast("int"), "length_of_stay": stay, "hidden": F.lit(0)})
    counts = _counted(rows, F.count("*"))
    for column in HIDDEN:
        small = F.col("group_size") < k
        changed = {column: F.when(~small, F.col(column)), "hidden": F.col("hidden") + small.cast("int")}
        counts = _counted(counts.withColumns(changed), F.sum("n"))
    counts = save_for_run(counts, "public-groups")

    published = counts.filter(F.col("group_size") >= k)
    coarsened, left_out = counts.agg(
        F.sum(F.when((F.col("hidden") > 0) & (F.col("group_size") >= k), F.col("n"))), F.sum(F.when(F.col("group_size") < k, F.col("n")))
    ).first()
    log.info("%s admissions coarsened, %s left out", coarsened or 0, left_out or 0)
    too_small = published.groupBy(*GROUP).agg(F.sum("n").alias("n")).filter(F.col("n") < k)
    if not too_small.isEmpty():
        raise RuntimeError(f"a group of fewer than {k} admissions would be published")
    return expand_counts(published.drop("hidden", "group_size"), "n").select(*GROUP, "length_of_stay")


PUBLIC_ROWS_SQL = FACT_TABLE_SQL + """
, banded AS (SELECT arrival_year, arrival_month, i94res, i94visa, gender, CAST(floor(i94bir / 10) * 10 AS INTEGER) AS age_band,
                    nullif(length_of_stay, -9999) AS length_of_stay FROM facts),
without_age AS (SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY arrival_year, arrival_month, i94res, i94visa, gender, age_band) >= 10
                                       THEN age_band END AS age_band) FROM banded),
without_residence AS (SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY arrival_year, arrival_month, i94res, i94visa, gender, age_band) >= 10
                                             THEN i94res END AS i94res) FROM without_age)
SELECT * FROM without_residence
QUALIFY count(*) OVER (PARTITION BY arrival_year, arrival_month, i94res, i94visa, gender, age_band) >= 10
"""
