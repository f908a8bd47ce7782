"""Streaming ingestion of delivered extract batches.

All lines with one ``delivered_at`` are a delivery. The stream's source is a folder of
announcements: a small file for each delivery, which names the extracts it touches,
written in delivery order. The lines themselves stay where they were delivered. Each
micro-batch is one announcement, however many files its lines are in; the checkpoint
records which ones are done, so a stopped stream resumes with the next delivery and never
loads one twice.

Each micro-batch is handled by ``foreachBatch``:

* the extracts it touches are re-staged from their lines in this delivery and those
  announced before it, so a late batch corrects a month already loaded;
* passing months replace their fact partition, and a month that no longer validates is
  removed from the fact table and reported.

Everything a batch writes is a replacement keyed by month or extract, so replaying a
batch after a failure writes the same result again.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfarer.functions.codes import to_int_code
from wayfarer.operators.staging import FACT_TABLE_SQL, keep_first, prepare_lines
from wayfarer.period import Period
from wayfarer.plans.pipeline import stage_pass
from wayfarer.sinks.catalog import Warehouse, drop_month, insert_replacing_partitions, load_entries, prepare
from wayfarer.workspace import save_for_run

log = logging.getLogger(__name__)


ANNOUNCEMENT_SCHEMA = "delivered_at timestamp, extract_file string"


def announced_deliveries(spark: SparkSession, deliveries_dir: str) -> DataFrame:
    """Every announced delivery and extract, with the time of its announcement in milliseconds."""
    spark.createDataFrame([], ANNOUNCEMENT_SCHEMA).write.mode("ignore").parquet(deliveries_dir)
    found = spark.read.schema(ANNOUNCEMENT_SCHEMA).parquet(deliveries_dir)
    return found.select("*", _announced_at())


def _announced_at() -> Column:
    return F.unix_millis("_metadata.file_modification_time").alias("announced_at")


def announce_deliveries(extracts: DataFrame, deliveries_dir: str) -> int:
    """Announces the deliveries that ``deliveries_dir`` lacks, oldest first; returns how many.

    A delivery must have arrived in full: lines that join it later are read only when
    another delivery touches their extract. Two narrow columns of the lines are read.
    """
    keys = ["delivered_at", "extract_file"]
    known = announced_deliveries(extracts.sparkSession, deliveries_dir)
    new = save_for_run(extracts.select(*keys).distinct().join(known, keys, "left_anti"), "new-deliveries")
    times = [r[0] for r in new.select(F.unix_micros("delivered_at").alias("t")).distinct().orderBy("t").collect()]
    for t in times:  # one small file each, so that the stream takes them one by one
        new.filter(F.unix_micros("delivered_at") == t).coalesce(1).write.mode("append").parquet(deliveries_dir)
    return len(times)


def delivered_so_far(extracts: DataFrame, deliveries_dir: str, batch: DataFrame) -> tuple[DataFrame | None, list[str]]:
    """The lines, delivered up to a batch of announcements, of the extracts it names.

    Deliveries may arrive out of order: what counts is when they were announced. An empty
    batch gives ``(None, [])``. A batch has one row for each extract of a delivery, and
    the announcements of these extracts are as few as their deliveries.
    """
    rows = batch.collect()
    if not rows:
        return None, []
    touched = sorted({r["extract_file"] for r in rows})
    known = announced_deliveries(extracts.sparkSession, deliveries_dir).filter(
        F.col("extract_file").isin(touched) & (F.col("announced_at") <= max(r["announced_at"] for r in rows))
    )
    lines = extracts.filter(F.col("extract_file").isin(touched))
    return lines.join(F.broadcast(known), ["extract_file", "delivered_at"], "left_semi"), touched


def start_deliveries(
    spark: SparkSession,
    extracts_dir: str,
    checkpoint_dir: str,
    schema,
    available_now: bool,
    handle: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Announces what has been delivered and starts a stream that calls ``handle`` with each announcement."""
    deliveries_dir = f"{checkpoint_dir}/deliveries"
    announce_deliveries(spark.read.schema(schema).parquet(extracts_dir), deliveries_dir)
    source = spark.readStream.schema(ANNOUNCEMENT_SCHEMA).option("maxFilesPerTrigger", 1).parquet(deliveries_dir)
    writer = source.select("*", _announced_at()).writeStream.foreachBatch(handle)
    writer = writer.option("checkpointLocation", f"{checkpoint_dir}/progress")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _start(
    spark: SparkSession,
    extracts_dir: str,
    checkpoint_dir: str,
    schema,
    available_now: bool,
    reload: Callable[[DataFrame, list[str], int], None],
) -> StreamingQuery:
    """Starts a stream that calls ``reload`` for each delivery with all lines so far of the extracts it touches."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        extracts = spark.read.schema(schema).parquet(extracts_dir)
        lines, touched = delivered_so_far(extracts, f"{checkpoint_dir}/deliveries", batch)
        if lines is not None:
            reload(lines, touched, batch_id)

    return start_deliveries(spark, extracts_dir, checkpoint_dir, schema, available_now, handle)


@dataclass
class IngestLog:
    """Months loaded and months failing validation, per micro-batch."""

    loaded: dict[int, list[str]] = field(default_factory=dict)
    failed: dict[int, dict[str, str]] = field(default_factory=dict)


def restage_touched_months(
    spark: SparkSession, lines: DataFrame, touched: list[str], wh: Warehouse
) -> tuple[list[str], dict[str, str]]:
    """Re-stages the touched extracts from ``lines``; replaces passing months, removes failing ones."""
    outcome = stage_pass(lines, None)
    if outcome.passed:
        load_entries(spark, outcome.facts_of(outcome.passed), wh)
    failed = dict(outcome.failed)
    for name in touched:
        if name not in outcome.passed and name not in failed:
            failed[name] = "no line remains"
    for name, why in failed.items():
        try:
            drop_month(spark, wh, Period.from_extract_file(name))
        except ValueError:
            pass
        log.warning("extract %s not loaded: %s", name, why)
    return outcome.passed, failed


def start_ingest(
    spark: SparkSession,
    extracts_dir: str,
    checkpoint_dir: str,
    wh: Warehouse,
    schema,
    available_now: bool = True,
    record: IngestLog | None = None,
) -> StreamingQuery:
    """Starts the ingestion stream over the lines in ``extracts_dir``.

    With ``available_now`` it stops after the deliveries present; otherwise it runs on,
    and ``announce_deliveries`` tells it of new ones.
    """
    prepare(spark, wh)
    record = record if record is not None else IngestLog()

    def reload(lines: DataFrame, touched: list[str], batch_id: int) -> None:
        record.loaded[batch_id], record.failed[batch_id] = restage_touched_months(spark, lines, touched, wh)

    return _start(spark, extracts_dir, checkpoint_dir, schema, available_now, reload)


def run_ingest(spark: SparkSession, extracts_dir: str, checkpoint_dir: str, wh: Warehouse, schema) -> IngestLog:
    """Loads the deliveries that the checkpoint doesn't know yet, one by one, and returns what happened."""
    record = IngestLog()
    query = start_ingest(spark, extracts_dir, checkpoint_dir, wh, schema, True, record)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return record


# Running counts of distinct admissions per arrival month and entry channel.


def extract_arrival_counts(lines: DataFrame) -> DataFrame:
    """Per extract, arrival month and channel: kept admissions.

    Lines with a placeholder or missing key or without an arrival day are ignored; of the
    rest, one line per extract and admission number is kept, the smallest ``cicid``. No
    period validation: a line counts under its own arrival month.
    """
    usable = prepare_lines(lines).filter(
        F.col("admnum").isNotNull() & (F.col("admnum") != 0) & F.col("arrival_date").isNotNull()
    )
    kept = keep_first(usable, ["extract_file", "admnum"], [F.col("cicid").asc_nulls_last()])
    return kept.groupBy(
        "extract_file",
        F.year("arrival_date").cast("int").alias("arrival_year"),
        F.month("arrival_date").cast("int").alias("arrival_month"),
        to_int_code(F.col("i94mode")).alias("i94mode"),
    ).agg(F.count(F.lit(1)).alias("admissions"))


def counts_table(wh: Warehouse) -> str:
    return f"{wh.outputs}.extract_arrival_counts"


def start_arrival_counts(
    spark: SparkSession, extracts_dir: str, checkpoint_dir: str, wh: Warehouse, schema, available_now: bool = True
) -> StreamingQuery:
    """Keeps per-extract counts current after each delivery; totals are a sum over extracts.

    The per-extract table is partitioned by extract file and each batch replaces only the
    partitions of the extracts it touched, recomputed from all their lines so far, so a
    replayed batch or a late delivery leaves exact counts.
    """
    prepare(spark, wh)
    table = counts_table(wh)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} (arrival_year int, arrival_month int, i94mode int, "
        "admissions bigint, extract_file string) USING parquet PARTITIONED BY (extract_file)"
    )

    def reload(lines: DataFrame, touched: list[str], batch_id: int) -> None:
        insert_replacing_partitions(extract_arrival_counts(lines).select(*spark.table(table).columns), table)

    return _start(spark, extracts_dir, checkpoint_dir, schema, available_now, reload)


def arrival_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Current totals: kept admissions per arrival year, month and channel over all extracts."""
    return (
        spark.table(counts_table(wh))
        .groupBy("arrival_year", "arrival_month", "i94mode")
        .agg(F.sum("admissions").cast("long").alias("admissions"))
    )


# Reference SQL (DuckDB) for the final state of both streams.

INGESTED_FACTS_SQL = FACT_TABLE_SQL + "SELECT * FROM facts"

ARRIVAL_COUNTS_SQL = FACT_TABLE_SQL + """
SELECT CAST(year(arrival_date) AS INTEGER) AS arrival_year, CAST(month(arrival_date) AS INTEGER) AS arrival_month,
       CAST(trunc(i94mode) AS INTEGER) AS i94mode, count(*) AS admissions
FROM (SELECT * FROM dated_lines
      WHERE admnum IS NOT NULL AND admnum <> 0 AND arrival_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY extract_file, admnum ORDER BY cicid) = 1)
GROUP BY 1, 2, 3
"""
