"""Reports, checks and summaries that work on loaded tables."""

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_connection
from tests.fixtures import raw_rows
from tests.test_pipeline import JANUARY, hand_built_tables
from wayfarer import jobs
from wayfarer.operators.quality import Check, QualityCheckError, QueryCheck, measure_checks, row_count, run_checks
from wayfarer.period import Period
from wayfarer.plans import pipeline, spans
from wayfarer.plans.reports import temporary_views
from wayfarer.sinks.catalog import Warehouse, loaded_months, read_facts


def test_a_share_above_its_limit_blocks_a_run(spark):
    tables = hand_built_tables(spark)
    share = Check("first_residence_share", "us_entries", lambda df: F.count_if(F.col("gender").isNotNull()) / row_count(df), lambda v: v <= 0.1)
    for run in (lambda wh: pipeline.run_month(spark, tables, JANUARY, wh, [share]), lambda wh: pipeline.backfill(spark, tables, wh, [share])):
        wh = Warehouse.fresh(spark, "t_share")
        with pytest.raises(QualityCheckError) as err:
            run(wh)
        assert err.value.failed == ["first_residence_share"] and spark.catalog.listTables(wh.outputs) == []
    codes = {"codes": spark.createDataFrame([(1,), (2,), (None,)], "code int")}
    missing = Check("missing", "codes", lambda df: F.count_if(F.col("code").isNull()) / row_count(df), lambda v: v <= 0.1)
    found = run_checks(spark, codes, [missing], raise_on_failure=False).first()
    assert found["observed"] == pytest.approx(1 / 3) and not found["passed"]
    with pytest.raises(ValueError, match="missing"):
        measure_checks(codes, [Check("missing", "codes", row_count, lambda v: v > 0, to_previous=True)])


def test_temporary_views_leave_the_session_as_it_was(spark):
    spark.range(3).createOrReplaceTempView("own_view")
    with temporary_views(spark, {"own_view": spark.range(5), "other_view": spark.range(7)}):
        inside = spark.sql("SELECT (SELECT count(*) FROM own_view) + (SELECT count(*) FROM other_view) AS n")
    assert inside.first()["n"] == 12 and spark.table("own_view").count() == 3 and not spark.catalog.tableExists("other_view")
    spark.catalog.dropTempView("own_view")


def test_reports_follow_corrections_in_the_loaded_tables(spark):
    wh = Warehouse.fresh(spark, "t_corrected")
    pipeline.run_month(spark, hand_built_tables(spark), JANUARY, wh)
    before = jobs.reports_from_loaded_tables(spark, wh)
    assert before.select("table_name").distinct().count() == 4
    assert before.agg(F.sum("visitor_count")).first()[0] > 1
    spark.createDataFrame([(582, "ELSEWHERE")], "code int, country_name string").write.mode("overwrite").insertInto(wh.code_table("country"))
    after = jobs.reports_from_loaded_tables(spark, wh, [JANUARY])
    assert {r[0] for r in after.filter("average_stay is not null").select("country_name").collect()} <= {"ELSEWHERE", None}
    with pytest.raises(ValueError, match="without facts"):
        jobs.reports_from_loaded_tables(spark, wh, [Period(2016, 7)])


def test_one_failing_query_check_holds_back_all_reports(spark, small_dir):
    wh = Warehouse.fresh(spark, "t_queries")
    bad = [
        QueryCheck("no_row", ["us_entries"], "SELECT 1 FROM IDENTIFIER(:table) WHERE false", lambda v: True),
        QueryCheck("text", ["port_codes", "us_entries"], "SELECT 'yes' FROM IDENTIFIER(:table) LIMIT 1", lambda v: v == "yes"),
    ]
    got = {(r["check_name"], r["table_name"]): r["passed"] for r in jobs.check_tables_by_query(spark, small_dir, bad, wh).collect()}
    assert got == {("no_row", "us_entries"): False, ("text", "port_codes"): True, ("text", "us_entries"): True}
    assert spark.catalog.listTables(wh.outputs) == []
    assert pipeline.publish_if_checked(spark, wh, bad[1:]).count() == 2
    assert len(spark.catalog.listTables(wh.outputs)) == 4 * len(loaded_months(spark, wh)) > 0


def test_span_reports_stay_near_exact_numbers(spark, small_dir):
    got = {(r["span_start"], r["span_end"], r["i94res"]): r for r in jobs.report_any_span(spark, small_dir).collect()}
    want = duckdb_connection(small_dir).execute(spans.SPANS_SQL).fetchall()
    assert len(got) == len(want)
    for *key, admissions, age, distinct, stays in want:
        r = got[tuple(key)]
        assert r["admissions"] == admissions and r["average_age"] == (age if age is None else pytest.approx(age))
        assert abs(r["distinct_admissions"] - distinct) <= (2 if distinct < 40 else 0.05 * distinct)
        if not stays:
            assert r["median_stay"] is None
        else:
            assert sum(s <= r["median_stay"] for s in stays) >= 0.45 * len(stays) <= sum(s >= r["median_stay"] for s in stays)


def test_only_changed_months_are_summarised_again(spark):
    february = [dict(r, admnum=r["admnum"] and r["admnum"] + 100, arrdate=20485.0 + r["cicid"], depdate=None) for r in raw_rows(extract_file="i94_feb16_sub.parquet", month=2)]
    tables, wh = hand_built_tables(spark, raw_rows() + february), Warehouse.fresh(spark, "t_spans")
    pipeline.backfill(spark, tables, wh)

    def written():
        rows = spark.table(spans.summary_table(wh)).select("arrival_month", F.col("_metadata.file_name")).distinct().collect()
        return {month: {r[1] for r in rows if r[0] == month} for month in (1, 2)}

    assert spans.summarise_months(spark, wh).agg(F.sum("admissions")).first()[0] == read_facts(spark, wh).count()
    first = written()
    spans.summarise_months(spark, wh)
    assert written() == first
    pipeline.load_months(spark, tables.extracts, [Period(2016, 2)], wh)
    spans.summarise_months(spark, wh)
    again = written()
    assert again[1] == first[1] and again[2].isdisjoint(first[2])
