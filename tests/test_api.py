"""Smaller building blocks: code tables from mappings, load modes, SQL reports, audits."""

from pyspark.sql import functions as F

from tests.fixtures import extracts_df, raw_rows
from wayfarer.functions import code_to_text, text_to_code
from wayfarer.operators.aggregates import count_mismatches, preview
from wayfarer.operators.quality import key_audit
from wayfarer.operators.staging import stage_extracts
from wayfarer.period import Period, extract_period_month, extract_period_year, file_label, report_prefix
from wayfarer.plans.reports import run_report_sql
from wayfarer.sinks.catalog import Warehouse, load_code_tables, load_entries, prepare, read_facts
from wayfarer.sources import dimension_from_mapping


def test_code_table_from_mapping_keeps_text_codes(spark):
    # Labels and codes are made up for the test.
    ports = dimension_from_mapping(spark, {"060": "Leading zero", "CP ": "Padded code"}, "port")
    assert sorted(map(tuple, ports.collect())) == [("060", "Leading zero"), ("CP ", "Padded code")]
    reasons = dimension_from_mapping(spark, {1: "Business", 2: "Pleasure"}, "trip_reason")
    assert reasons.schema["code"].dataType.simpleString() == "int"


def test_append_mode_duplicates_and_replace_mode_does_not(spark):
    facts = stage_extracts(extracts_df(spark, raw_rows())).facts()
    wh = Warehouse.fresh(spark, "t_modes")
    prepare(spark, wh)
    load_entries(spark, facts, wh)
    load_entries(spark, facts, wh, mode="append")
    assert read_facts(spark, wh).count() == 16
    load_entries(spark, facts, wh)
    assert read_facts(spark, wh).count() == 8


def test_code_tables_without_truncate_append(spark):
    codes = {"trip_reason": dimension_from_mapping(spark, {1: "Business"}, "trip_reason")}
    wh = Warehouse.fresh(spark, "t_truncate")
    prepare(spark, wh)
    load_code_tables(spark, wh, codes)
    load_code_tables(spark, wh, codes, truncate=False)
    assert spark.table(wh.code_table("trip_reason")).count() == 2
    load_code_tables(spark, wh, codes)
    assert spark.table(wh.code_table("trip_reason")).count() == 1


def test_report_sql_binds_the_period_as_parameters(spark):
    facts = stage_extracts(extracts_df(spark, raw_rows())).facts()
    sql = "SELECT count(*) AS n FROM entries WHERE arrival_year = :year AND arrival_month = :month"
    assert run_report_sql(spark, sql, Period(2016, 1), {"entries": facts}).first()["n"] == 8
    assert run_report_sql(spark, sql, Period(2016, 2), {"entries": facts}).first()["n"] == 0


def test_key_audit_counts_null_and_repeated_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, "b")], "k long, g string")
    overall = key_audit(df, "k").first()
    assert (overall["rows"], overall["null_keys"], overall["repeated_keys"]) == (4, 1, 1)
    per = {r["g"]: r["repeated_keys"] for r in key_audit(df, "k", ["g"]).collect()}
    assert per == {"a": 1, "b": 0}


def test_legacy_text_round_trip_and_period_labels(spark):
    df = spark.createDataFrame([(582,), (None,), (1,)], "c int")
    out = df.select(code_to_text(F.col("c")).alias("t")).select("t", text_to_code(F.col("t")).alias("back"))
    assert sorted(map(tuple, out.collect()), key=str) == [("1.0", 1), ("582.0", 582), ("nan", None)]
    names = spark.createDataFrame([("i94_jan16_sub.parquet",), ("i94_dec99_sub.parquet",), ("junk",)], "f string")
    got = names.select(
        extract_period_year(F.col("f")).alias("y"), extract_period_month(F.col("f")).alias("m")
    ).withColumns({"label": file_label(F.col("y"), F.col("m")), "prefix": report_prefix(F.col("y"), F.col("m"))})
    assert [tuple(r) for r in got.collect()] == [
        (2016, 1, "jan16", "jan2016"),
        (2099, 12, "dec99", "dec2099"),
        (None, None, None, None),
    ]
    assert Period.from_extract_file("i94_feb16_sub.parquet") == Period(2016, 2)
    assert Period(2016, 2).report_prefix == "feb2016" and Period(2016, 2).file_label == "feb16"


def test_mismatch_count_treats_missing_as_different(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (None, 1), (None, None)], "a int, b int")
    assert df.agg(count_mismatches(F.col("a"), F.col("b"))).first()[0] == 3
    assert preview(df, 2, ["b"]).count() == 2


def test_file_name_parsers_agree_on_every_valid_name(spark):
    periods = [Period(y, m) for y in range(2000, 2100) for m in range(1, 13)]
    assert all(Period.from_extract_file(p.extract_file) == p for p in periods)
    # Malformed names made up for the test.
    odd = ["i94_Jan16_sub.parquet", "i94_jan6_sub.parquet", "i94_xyz16_sub.parquet", "i94_jan16_sub.parquet.bak"]
    names = spark.createDataFrame([(p.extract_file,) for p in periods] + [(n,) for n in odd], "f string")
    got = {
        r["f"]: (r["y"], r["m"])
        for r in names.select("f", extract_period_year(F.col("f")).alias("y"), extract_period_month(F.col("f")).alias("m")).collect()
    }
    assert all(got[p.extract_file] == (p.year, p.month) for p in periods)
    assert all(got[n][1] is None for n in odd)
