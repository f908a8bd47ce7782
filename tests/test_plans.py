"""Physical-plan properties that matter at scale: pushdown, pruning, broadcasts, no Python."""

import contextlib
import io

from tests.fixtures import code_tables, extracts_df, raw_rows
from wayfarer import jobs
from wayfarer.operators.staging import STAGED_LINE_COLUMNS, kept_lines, stage_extracts
from wayfarer.period import Period
from wayfarer.plans import reports
from wayfarer.sinks.catalog import Warehouse, load_entries, prepare, read_facts
from wayfarer.sinks.layout import file_spans
from wayfarer.sources.extracts import read_monthly_extract
from wayfarer.sources.tables import read_arrival_extracts, read_city_temperatures


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_month_filter_reaches_the_scan_and_columns_are_pruned(spark, small_dir):
    raw = read_arrival_extracts(spark, small_dir)
    text = plan(kept_lines(read_monthly_extract(raw, Period(2016, 1))).select(*STAGED_LINE_COLUMNS))
    assert "EqualTo(extract_file,i94_jan16_sub.parquet)" in text
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    for unused in ("visapost", "occup", "insnum", "fltno", "dtaddto"):
        assert unused not in read_schema


def test_keep_first_limits_each_key_before_the_shuffle(spark, small_dir):
    text = plan(kept_lines(read_arrival_extracts(spark, small_dir)))
    assert "WindowGroupLimit" in text and "Partial" in text


def before_the_first_shuffle(df) -> str:
    """The steps between the shuffle nearest to the result and the scan below it."""
    steps = plan(df).split("Exchange", 1)[1]
    return steps[: steps.index("Scan")]


def test_lines_are_not_sorted_before_their_shuffle(spark, small_dir):
    assert "Sort" not in before_the_first_shuffle(kept_lines(read_arrival_extracts(spark, small_dir)))


def test_file_spans_do_not_sort_all_rows(spark, tmp_path):
    stage_extracts(extracts_df(spark, raw_rows())).facts().write.parquet(f"{tmp_path}/facts")
    spans = file_spans(spark.read.parquet(f"{tmp_path}/facts"))
    assert plan(spans).split("\n\n")[0].rpartition("Exchange")[2].count("Sort") == 0


def test_summary_reads_two_columns(spark, small_dir):
    text = plan(reports.temp_summary(read_city_temperatures(spark, small_dir)))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "country" in read_schema and "averagetemperature" in read_schema
    assert "city" not in read_schema and "latitude" not in read_schema


def test_monthly_report_prunes_fact_partitions_and_broadcasts_codes(spark):
    wh = Warehouse.fresh(spark, "t_plans")
    prepare(spark, wh)
    facts = stage_extracts(extracts_df(spark, raw_rows())).facts()
    load_entries(spark, facts, wh)
    report = reports.demographics_by_channel(read_facts(spark, wh), code_tables(spark)["entry_channel"], Period(2016, 1))
    report.collect()
    text = plan(report)
    assert "PartitionFilters" in text and "arrival_month" in text
    assert "BroadcastHashJoin" in text


def test_passing_extracts_are_broadcast_not_shuffled_by_name(spark, small_dir):
    text = plan(stage_extracts(read_arrival_extracts(spark, small_dir)).facts())
    assert "BroadcastExchange" in text and "LeftSemi" in text


def test_no_python_in_the_analyses(spark, small_dir):
    for job in (
        jobs.channel_gender_rollup,
        jobs.rolling_7day_arrivals_by_port,
        jobs.quarantine_invalid_records,
        jobs.audit_admission_keys,
        jobs.stratified_sample_entries,
        jobs.visitors_climate_correlation,
    ):
        text = plan(job(spark, small_dir))
        for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
            assert marker not in text, (job.__name__, marker)


def test_results_do_not_depend_on_shuffle_partitions(spark, small_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, jobs.top_destinations_by_residence(spark, small_dir).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, jobs.top_destinations_by_residence(spark, small_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many
