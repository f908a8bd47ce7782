"""Loading of deliveries that are complete by the sender's manifest.

A delivery is all lines of one extract with one ``delivered_at``. The manifest says how
many lines it should hold. A delivery that falls short is held back, and so is what
follows it for the same extract, because a late batch corrects the lines before it.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.operators.staging import FACT_TABLE_SQL
from wayfarer.period import Period
from wayfarer.plans.pipeline import stage_pass
from wayfarer.sinks.catalog import Warehouse, drop_month, load_entries, prepare
from wayfarer.workspace import save_for_run

log = logging.getLogger(__name__)

DELIVERY = ["extract_file", "delivered_at"]


def delivery_status(extracts: DataFrame, manifest: DataFrame) -> DataFrame:
    """Every delivery announced or arrived, with its line counts, ``status``, and whether it may be loaded.

    Lines that were sent twice count once.
    """
    expected = manifest.groupBy(*DELIVERY).agg(F.sum("expected_lines").cast("bigint").alias("expected_lines"))
    received = extracts.groupBy(*DELIVERY).agg(F.count_distinct("cicid").alias("received_lines"))
    found = expected.join(received, DELIVERY, "full").fillna(0, ["received_lines"])
    difference = F.col("received_lines") - F.col("expected_lines")
    status = (
        F.when(difference.isNull(), "unannounced")
        .when(difference == 0, "complete")
        .when(F.col("received_lines") == 0, "missing")
        .when(difference < 0, "partial")
        .otherwise("surplus")
    )
    so_far = Window.partitionBy("extract_file").orderBy("delivered_at")
    return found.withColumn("status", status).withColumn("loaded", F.bool_and(F.col("status") == "complete").over(so_far))


def load_complete_deliveries(spark: SparkSession, extracts: DataFrame, manifest: DataFrame, wh: Warehouse) -> DataFrame:
    """Loads each month from its complete deliveries; returns ``delivery_status`` with the month's ``fact_rows``.

    A month's facts are replaced. A month whose complete deliveries don't validate, or
    that has none, holds no facts afterwards. Running again gives the same tables, and
    loads what was held back once nothing holds it back.
    """
    prepare(spark, wh)
    status = save_for_run(delivery_status(extracts, manifest), "delivery-status")
    for r in status.filter("not loaded").collect():  # a row per delivery
        log.warning("delivery of %s at %s held back: it or an earlier one isn't complete (%s)", r["extract_file"], r["delivered_at"], r["status"])
    usable = F.broadcast(status.filter("loaded").select(*DELIVERY))  # as small as the manifest
    outcome = stage_pass(extracts.join(usable, DELIVERY, "left_semi"))
    if outcome.passed:
        load_entries(spark, outcome.facts_of(outcome.passed), wh)
    rows = {r["extract_file"]: r["kept_lines"] if r["passed"] else 0 for r in outcome.checks}
    names = [r[0] for r in status.select("extract_file").distinct().collect()]
    for name in names:
        if not rows.get(name):
            try:
                drop_month(spark, wh, Period.from_extract_file(name))
            except ValueError:
                log.warning("extract %s names no month", name)
    counts = spark.createDataFrame([(n, rows.get(n, 0)) for n in names], "extract_file string, fact_rows bigint")
    return status.join(F.broadcast(counts), "extract_file")


COMPLETE_DELIVERIES_SQL = """
WITH expected AS (SELECT extract_file, delivered_at, CAST(sum(expected_lines) AS BIGINT) AS expected_lines FROM delivery_manifest GROUP BY ALL),
received AS (SELECT extract_file, delivered_at, count(DISTINCT cicid) AS received_lines FROM arrival_extracts GROUP BY ALL),
counted AS (SELECT extract_file, delivered_at, expected_lines, coalesce(received_lines, 0) AS received_lines
            FROM expected FULL JOIN received USING (extract_file, delivered_at)),
statuses AS (
    SELECT *, CASE WHEN expected_lines IS NULL THEN 'unannounced' WHEN received_lines = expected_lines THEN 'complete'
                   WHEN received_lines = 0 THEN 'missing' WHEN received_lines < expected_lines THEN 'partial' ELSE 'surplus' END AS status
    FROM counted),
deliveries AS (
    SELECT *, NOT EXISTS (SELECT 1 FROM statuses e WHERE e.extract_file = s.extract_file AND e.delivered_at <= s.delivered_at
                          AND e.status <> 'complete') AS loaded
    FROM statuses s),
loaded_lines AS (SELECT a.* FROM arrival_extracts a JOIN deliveries d USING (extract_file, delivered_at) WHERE d.loaded),
""" + FACT_TABLE_SQL.strip().removeprefix("WITH").replace("FROM arrival_extracts", "FROM loaded_lines") + """
SELECT extract_file, delivered_at, expected_lines, received_lines, status, loaded,
       (SELECT count(*) FROM passing_lines p WHERE p.extract_file = d.extract_file) AS fact_rows
FROM deliveries d
"""
