"""Loads, reruns and the quality gate of the monthly cycle."""

import pytest
from pyspark.sql import functions as F

from tests.fixtures import code_tables, extracts_df, raw_rows, temperatures
from wayfarer import jobs
from wayfarer.operators.quality import Check, QualityCheckError, equals_zero, row_count
from wayfarer.operators.staging import StagingError
from wayfarer.period import Period
from wayfarer.plans import pipeline
from wayfarer.sinks.catalog import Warehouse, load_code_tables, prepare, read_facts
from wayfarer.sources.tables import RawTables

JANUARY = Period(2016, 1)


def hand_built_tables(spark, rows=None, codes=None):
    codes = codes or code_tables(spark)
    return RawTables(
        extracts=extracts_df(spark, rows if rows is not None else raw_rows()),
        temperatures=temperatures(spark),
        countries=codes["country"],
        ports=codes["port"],
        channels=codes["entry_channel"],
        states=codes["state"],
        reasons=codes["trip_reason"],
    )


def table_rows(spark, wh):
    return {
        name: sorted(map(tuple, spark.table(name).collect()), key=str)
        for name in [*wh.base_tables().values(), *[wh.report_table(JANUARY, n) for n in pipeline.reports.REPORT_NAMES]]
        if spark.catalog.tableExists(name)
    }


def test_monthly_cycle_counts_and_rerun_changes_nothing(spark):
    t = hand_built_tables(spark)
    wh = Warehouse.fresh(spark, "t_cycle")
    counts = pipeline.run_month(spark, t, JANUARY, wh)
    assert counts[wh.fact_table] == 8
    assert counts[wh.report_table(JANUARY, "demographics_by_channel")] == 4
    assert counts[wh.report_table(JANUARY, "length_of_stay")] == 5
    assert counts[wh.report_table(JANUARY, "state_trip_reasons")] == 6
    assert counts[wh.report_table(JANUARY, "freqs_and_mean_temps")] == 4
    before = table_rows(spark, wh)
    pipeline.run_month(spark, t, JANUARY, wh)
    assert table_rows(spark, wh) == before


def test_loading_a_month_twice_equals_once_and_touches_no_other_month(spark):
    feb = raw_rows(extract_file="i94_feb16_sub.parquet", month=2)
    for r in feb:
        r["arrdate"] = 20485 + r["cicid"]
        r["depdate"] = r["arrdate"] + 5
        if r["admnum"]:
            r["admnum"] += 100
    t = hand_built_tables(spark, raw_rows() + feb)
    wh = Warehouse.fresh(spark, "t_load")
    prepare(spark, wh)
    report = pipeline.load_months(spark, t.extracts, [JANUARY, Period(2016, 2), JANUARY], wh)
    assert report.loaded[-1] == JANUARY and sorted(report.loaded) == [JANUARY, JANUARY, Period(2016, 2)]
    first = sorted(map(repr, read_facts(spark, wh).collect()))
    pipeline.load_months(spark, t.extracts, [JANUARY], wh)
    assert sorted(map(repr, read_facts(spark, wh).collect())) == first
    assert read_facts(spark, wh).filter(F.col("arrival_month") == 2).count() == 8


def test_failing_period_leaves_the_table_and_is_reported(spark):
    t = hand_built_tables(spark, raw_rows(overrides={4: {"i94mon": 2.0}}))
    wh = Warehouse.fresh(spark, "t_fail")
    prepare(spark, wh)
    report = pipeline.load_months(spark, t.extracts, [JANUARY], wh)
    assert JANUARY in report.failed and report.loaded == []
    assert read_facts(spark, wh).count() == 0


def test_empty_code_table_stops_the_run_before_reports(spark):
    codes = code_tables(spark)
    codes["trip_reason"] = codes["trip_reason"].limit(0)
    t = hand_built_tables(spark, codes=codes)
    wh = Warehouse.fresh(spark, "t_gate")
    with pytest.raises(QualityCheckError) as err:
        pipeline.run_month(spark, t, JANUARY, wh)
    assert err.value.failed == ["trip_reason_codes"]
    for name in pipeline.reports.REPORT_NAMES:
        assert not spark.catalog.tableExists(wh.report_table(JANUARY, name))


def test_loading_code_tables_twice_keeps_one_copy(spark):
    codes = code_tables(spark)
    wh = Warehouse.fresh(spark, "t_codes")
    prepare(spark, wh)
    load_code_tables(spark, wh, codes)
    load_code_tables(spark, wh, codes)
    assert spark.table(wh.code_table("country")).count() == 5
    ports = {r["code"] for r in spark.table(wh.code_table("port")).collect()}
    assert ports == {"060", "CP ", "AAA"}


def test_backfill_loads_passing_extracts_and_reports_failures(spark):
    bad = raw_rows(extract_file="i94_feb16_sub.parquet", month=2)
    t = hand_built_tables(spark, raw_rows() + bad)
    wh = Warehouse.fresh(spark, "t_backfill")
    rows = {r.extract_file: r for r in pipeline.backfill(spark, t, wh)}
    assert rows["i94_jan16_sub.parquet"].status == "loaded"
    assert rows["i94_jan16_sub.parquet"].fact_rows == 8
    assert rows["i94_jan16_sub.parquet"].reports_written == 4
    assert rows["i94_feb16_sub.parquet"].status == "failed"
    assert "outside" in rows["i94_feb16_sub.parquet"].reason
    again = {r.extract_file: r for r in pipeline.backfill(spark, t, wh)}
    assert again == rows
    assert read_facts(spark, wh).count() == 8


def two_good_months():
    feb = raw_rows(extract_file="i94_feb16_sub.parquet", month=2)
    for r in feb:
        r["arrdate"] = 20485 + r["cicid"]
        r["depdate"] = r["arrdate"] + 3
        if r["admnum"]:
            r["admnum"] += 100
    return raw_rows() + feb


def test_backfill_equals_the_monthly_cycle_run_month_by_month(spark):
    t = hand_built_tables(spark, two_good_months())
    one_pass = Warehouse.fresh(spark, "t_onepass")
    pipeline.backfill(spark, t, one_pass)
    monthly = Warehouse.fresh(spark, "t_monthly")
    for period in (JANUARY, Period(2016, 2)):
        pipeline.run_month(spark, t, period, monthly)
    assert sorted(map(repr, read_facts(spark, one_pass).collect())) == sorted(
        map(repr, read_facts(spark, monthly).collect())
    )
    for period in (JANUARY, Period(2016, 2)):
        for name in pipeline.reports.REPORT_NAMES:
            a = sorted(map(repr, spark.table(one_pass.report_table(period, name)).collect()))
            b = sorted(map(repr, spark.table(monthly.report_table(period, name)).collect()))
            assert a == b, (period, name)


def test_state_report_counts_add_up_to_entries_with_a_trip_reason(spark):
    t = hand_built_tables(spark, two_good_months())
    wh = Warehouse.fresh(spark, "t_sums")
    pipeline.backfill(spark, t, wh)
    facts = read_facts(spark, wh)
    for period in (JANUARY, Period(2016, 2)):
        total = spark.table(wh.report_table(period, "state_trip_reasons")).agg(F.sum("count")).first()[0]
        month = facts.filter((F.col("arrival_year") == period.year) & (F.col("arrival_month") == period.month))
        assert total == month.filter(F.col("i94visa").isNotNull()).count()


def test_failing_user_checks_stop_the_run_and_are_all_named(spark):
    t = hand_built_tables(spark)
    wanted = [Check("no_entries", "us_entries", row_count, equals_zero), Check("no_ports", "port_codes", row_count, equals_zero)]
    for run in (lambda wh: pipeline.run_month(spark, t, JANUARY, wh, wanted), lambda wh: pipeline.backfill(spark, t, wh, wanted)):
        wh = Warehouse.fresh(spark, "t_user_checks")
        with pytest.raises(QualityCheckError) as err:
            run(wh)
        assert sorted(err.value.failed) == ["no_entries", "no_ports"]
        assert spark.catalog.listTables(wh.outputs) == []


def test_reports_are_written_as_tables_and_replaced(spark, small_dir):
    wh = Warehouse.fresh(spark, "t_reports")
    for _ in range(2):
        rows = [job(spark, small_dir, wh=wh).count() for job in (jobs.demographics_by_channel, jobs.length_of_stay_by_residence)]
    assert {t.name for t in spark.catalog.listTables(wh.outputs)} == {"jan2016_demographics_by_channel", "jan2016_length_of_stay"}
    assert rows == [spark.table(wh.report_table(JANUARY, n)).count() for n in ("demographics_by_channel", "length_of_stay")]


def test_staging_twice_leaves_one_copy_and_a_failing_month_none(spark, small_dir, odd_dir, tmp_path):
    once = jobs.stage_monthly_entries(spark, small_dir, staging_dir=str(tmp_path / "good")).count()
    again = jobs.stage_monthly_entries(spark, small_dir, staging_dir=str(tmp_path / "good"))
    assert again.count() == once > 0
    assert [p.name for p in (tmp_path / "good").iterdir()] == [JANUARY.file_label]
    with pytest.raises(StagingError):
        jobs.stage_monthly_entries(spark, odd_dir, staging_dir=str(tmp_path / "bad"))
    assert not (tmp_path / "bad").exists()
