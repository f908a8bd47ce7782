"""Streaming ingestion over a landing folder of hand-built deliveries, with stops and replays."""

import datetime
import tempfile

from pyspark.sql import functions as F

from tests.compare import diff, duckdb_connection, duckdb_rows, spark_rows
from tests.fixtures import JAN, RAW_SCHEMA, extracts_df, raw_rows
from wayfarer.sinks.catalog import Warehouse, read_facts
from wayfarer import jobs
from wayfarer.sources.tables import read_arrival_extracts
from wayfarer.streaming import ingest
from wayfarer.streaming.ingest import arrival_counts, run_ingest, start_arrival_counts

MAIN = datetime.datetime(2016, 2, 6, 2, 0)
LATE = datetime.datetime(2016, 3, 20, 3, 30)


def deliveries(spark):
    """January's main delivery (rows 1-8) and a late one (rows 9-10), plus a late line
    that arrives in February and so breaks the month."""
    rows = raw_rows()
    for r in rows:
        r["delivered_at"] = MAIN if r["cicid"] <= 8 else LATE
    late_break = dict(rows[0], cicid=11.0, admnum=90000000099.0, arrdate=20490.0, delivered_at=LATE)
    return rows, late_break


def land(spark, folder, rows):
    extracts_df(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_late_batch_corrects_and_restart_loads_nothing_twice(spark):
    rows, _ = deliveries(spark)
    root = tempfile.mkdtemp(prefix="run-stream-")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    wh = Warehouse.fresh(spark, "t_stream")

    land(spark, landing, [r for r in rows if r["delivered_at"] == MAIN])
    run_ingest(spark, landing, checkpoint, wh, RAW_SCHEMA)
    assert read_facts(spark, wh).count() == 6  # rows 1-8 less the duplicate and the zero key

    land(spark, landing, [r for r in rows if r["delivered_at"] == LATE])
    log = run_ingest(spark, landing, checkpoint, wh, RAW_SCHEMA)
    assert list(log.loaded.values()) == [[JAN]]
    final = sorted(map(repr, read_facts(spark, wh).collect()))
    assert len(final) == 8

    run_ingest(spark, landing, checkpoint, wh, RAW_SCHEMA)
    assert sorted(map(repr, read_facts(spark, wh).collect())) == final


def test_an_older_delivery_that_lands_last_loses_no_line(spark):
    rows, _ = deliveries(spark)
    root = tempfile.mkdtemp(prefix="run-stream-")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    wh = Warehouse.fresh(spark, "t_stream_order")
    for delivery in (LATE, MAIN):
        land(spark, landing, [r for r in rows if r["delivered_at"] == delivery])
        run_ingest(spark, landing, checkpoint, wh, RAW_SCHEMA)
    assert read_facts(spark, wh).count() == 8


def test_month_that_stops_validating_is_removed(spark):
    rows, late_break = deliveries(spark)
    root = tempfile.mkdtemp(prefix="run-stream-")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    wh = Warehouse.fresh(spark, "t_stream_fail")
    land(spark, landing, [r for r in rows if r["delivered_at"] == MAIN])
    run_ingest(spark, landing, checkpoint, wh, RAW_SCHEMA)
    assert read_facts(spark, wh).count() == 6
    land(spark, landing, [late_break])
    log = run_ingest(spark, landing, checkpoint, wh, RAW_SCHEMA)
    assert JAN in list(log.failed.values())[0]
    assert read_facts(spark, wh).count() == 0


def test_running_counts_match_a_batch_count(spark):
    rows, late_break = deliveries(spark)
    root = tempfile.mkdtemp(prefix="run-stream-")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    wh = Warehouse.fresh(spark, "t_counts")
    land(spark, landing, [r for r in rows if r["delivered_at"] == MAIN])
    start_arrival_counts(spark, landing, checkpoint, wh, RAW_SCHEMA).awaitTermination()
    land(spark, landing, [r for r in rows if r["delivered_at"] == LATE] + [late_break])
    start_arrival_counts(spark, landing, checkpoint, wh, RAW_SCHEMA).awaitTermination()
    got = {(r["arrival_month"], r["i94mode"]): r["admissions"] for r in arrival_counts(spark, wh).collect()}
    # Nine kept admissions: eight in January (rows 1, 4-10; row 2 repeats row 1) and the
    # late line, which counts under its own February arrival.
    assert sum(got.values()) == 9
    assert got[(2, 1)] == 1
    assert got[(1, 1)] == 3


def test_each_delivery_is_loaded_before_the_next(spark, monkeypatch):
    """Both deliveries are there when the stream starts, each in several files."""
    rows, _ = deliveries(spark)
    root = tempfile.mkdtemp(prefix="run-stream-")
    extracts_df(spark, rows).repartition(5).write.parquet(f"{root}/landing")
    wh, seen, restage = Warehouse.fresh(spark, "t_stream_steps"), [], ingest.restage_touched_months

    def watched(*args):
        outcome = restage(*args)
        seen.append(read_facts(spark, wh).count())
        return outcome

    monkeypatch.setattr(ingest, "restage_touched_months", watched)
    run_ingest(spark, f"{root}/landing", f"{root}/checkpoint", wh, RAW_SCHEMA)
    assert seen == [6, 8]


def test_a_stopped_stream_resumes_and_ends_with_the_reference_result(spark, small_dir):
    raw = read_arrival_extracts(spark, small_dir)
    root = tempfile.mkdtemp(prefix="run-restart-")
    landing, checkpoint = f"{root}/landing", f"{root}/checkpoint"
    wh = Warehouse.fresh(spark, "restart")
    early = F.col("delivered_at") < F.lit("2016-07-01").cast("timestamp")
    raw.filter(early).write.parquet(landing)
    run_ingest(spark, landing, checkpoint, wh, raw.schema)
    partial = read_facts(spark, wh).count()
    raw.filter(~early).write.mode("append").parquet(landing)
    assert len(run_ingest(spark, landing, checkpoint, wh, raw.schema).loaded) == raw.filter(~early).select("delivered_at").distinct().count()
    assert run_ingest(spark, landing, checkpoint, wh, raw.schema).loaded == {}
    got, want = spark_rows(read_facts(spark, wh)), duckdb_rows(duckdb_connection(small_dir), ingest.INGESTED_FACTS_SQL)
    assert got == want, diff(got, want)
    assert 0 < partial < len(got)


def test_running_counts_end_with_the_reference_result(spark, small_dir):
    got = spark_rows(jobs.streaming_arrival_counts(spark, small_dir))
    want = duckdb_rows(duckdb_connection(small_dir), ingest.ARRIVAL_COUNTS_SQL)
    assert got == want, diff(got, want)
