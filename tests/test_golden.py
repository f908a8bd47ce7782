"""Staging and the four monthly reports on the hand-built January 2016 extract."""

import math

import pytest
from pyspark.sql import functions as F

from tests.fixtures import JAN, code_tables, extracts_df, raw_rows, temperatures
from wayfarer.operators.staging import StagingError, stage_extracts, stage_month
from wayfarer.period import Period
from wayfarer.plans import reports

JANUARY = Period(2016, 1)


def rows_of(df):
    def norm(v):
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
        return v

    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def month(spark):
    return extracts_df(spark, raw_rows())


@pytest.fixture(scope="module")
def codes(spark):
    return code_tables(spark)


@pytest.fixture(scope="module")
def facts(spark, month):
    return stage_month(month, JANUARY).cache()


def test_staging_keeps_eight_rows_with_cleaned_values(facts):
    got = {
        r["admnum"]: (r["i94bir"], r["gender"], r["arrival_day"], r["departure_day"], r["departure_month"], r["length_of_stay"])
        for r in facts.collect()
    }
    assert got == {
        90000000001: (30.0, "F", 1, 11, 1, 10),
        90000000002: (41.0, "F", 31, 5, 2, 5),
        90000000003: (0.0, "M", 7, 7, 1, 0),
        90000000004: (None, None, 8, -9999, -9999, -9999),
        90000000005: (25.0, "X", 9, 7, 1, -2),
        90000000006: (60.0, "U", 10, 29, 2, 50),
        90000000007: (20.0, None, 11, 14, 1, 3),
        90000000008: (45.0, None, 12, 16, 1, 4),
    }


def test_staging_schema(facts):
    assert [(f.name, f.dataType.simpleString()) for f in facts.schema.fields] == [
        ("admnum", "bigint"),
        ("i94bir", "double"),
        ("gender", "string"),
        ("i94visa", "int"),
        ("i94cit", "int"),
        ("i94res", "int"),
        ("i94addr", "string"),
        ("i94mode", "int"),
        ("arrival_day", "bigint"),
        ("arrival_month", "bigint"),
        ("arrival_year", "bigint"),
        ("departure_day", "bigint"),
        ("departure_month", "bigint"),
        ("departure_year", "bigint"),
        ("length_of_stay", "bigint"),
    ]


def test_temperature_summary(spark):
    got = rows_of(reports.temp_summary(temperatures(spark)))
    assert got == [
        ("ARGENTINA", 18.0, 0.0),
        ("CHINA", None, None),
        ("FRANCE", 6.0, 2.0),
        ("JAPAN", 1.0, 0.0),
        ("JAPAN", 15.0, 5.0),
        ("MEXICO", 22.0, 0.0),
    ]


def test_demographics_by_channel(facts, codes):
    got = rows_of(reports.demographics_by_channel(facts, codes["entry_channel"], JANUARY))
    assert got == [("Air", "F", 35.5), ("Not reported", "U", 60.0), ("Sea", None, 20.0), (None, None, 45.0)]


def test_length_of_stay_truncates_and_keeps_unknown_codes_apart(facts, codes):
    got = rows_of(reports.length_of_stay(facts, codes["country"], JANUARY))
    assert got == [("CHINA, PRC", 50), ("FRANCE", 7), ("MEXICO Air Sea", 0), (None, 3), (None, 4)]
    exact = dict(rows_of(reports.length_of_stay(facts, codes["country"], JANUARY, exact=True)))
    assert exact["FRANCE"] == 7.5


def test_state_trip_reasons(facts, codes):
    got = rows_of(reports.state_trip_reasons(facts, codes["state"], codes["trip_reason"], JANUARY))
    assert got == [
        ("All Other Codes", "Business", 1),
        ("CALIFORNIA", "Student", 1),
        ("NEW YORK", "Pleasure", 2),
        ("TEXAS", "Business", 1),
        (None, "Pleasure", 1),
        (None, "Pleasure", 1),
    ]


def test_visitors_and_home_climate_matches_names_ignoring_trailing_blanks(spark, facts, codes):
    summary = reports.temp_summary(temperatures(spark))
    got = rows_of(reports.visitors_and_home_climate(facts, codes["country"], summary, JANUARY))
    assert got == [
        ("ARGENTINA ", 1, 18.0, 0.0),
        ("FRANCE", 2, 6.0, 2.0),
        ("JAPAN", 1, 1.0, 0.0),
        ("JAPAN", 1, 15.0, 5.0),
    ]


@pytest.mark.parametrize(
    "overrides",
    [
        {4: {"i94mon": 2.0}},
        {4: {"arrdate": 20485.0}},
        {4: {"arrdate": None}},
        {4: {"admnum": None}},
        {4: {"i94yr": None}},
        {4: {"arrdate": float("nan")}},
    ],
    ids=["wrong-month", "arrival-in-february", "no-arrival", "null-key", "null-year", "nan-arrival"],
)
def test_staging_rejects_the_month(spark, overrides):
    with pytest.raises(StagingError):
        stage_month(extracts_df(spark, raw_rows(overrides=overrides)), JANUARY)


def test_staging_rejects_an_empty_extract(spark):
    with pytest.raises(StagingError):
        stage_month(extracts_df(spark, []), JANUARY)


def test_extract_named_for_another_month_fails(spark):
    # Lines claim January but were delivered in the February extract.
    lines = extracts_df(spark, raw_rows(extract_file="i94_feb16_sub.parquet"))
    with pytest.raises(StagingError):
        stage_month(lines, Period(2016, 2))


def test_nan_behaves_like_null(spark, facts, codes):
    nan_rows = raw_rows()
    for r in nan_rows:
        for c in ("i94visa", "i94mode", "depdate", "i94res", "i94cit"):
            if r[c] is None:
                r[c] = float("nan")
    staged = stage_month(extracts_df(spark, nan_rows), JANUARY)
    assert rows_of(staged) == rows_of(facts)


def test_missing_residence_only_moves_the_row_to_the_null_group(spark, codes):
    # Row 9 loses its residence; its stay still forms its own NULL-labelled group.
    staged = stage_month(extracts_df(spark, raw_rows(overrides={9: {"i94res": None}})), JANUARY)
    got = rows_of(reports.length_of_stay(staged, codes["country"], JANUARY))
    assert got == [("CHINA, PRC", 50), ("FRANCE", 7), ("MEXICO Air Sea", 0), (None, 3), (None, 4)]


def test_placeholder_key_is_dropped_before_its_february_arrival_is_checked(facts):
    assert facts.filter(F.col("admnum") == 0).count() == 0


def test_each_extract_is_validated_alone(spark):
    good = raw_rows()
    bad = raw_rows(extract_file="i94_feb16_sub.parquet", month=2)
    staged = stage_extracts(extracts_df(spark, good + bad))
    checks = {r["extract_file"]: r["passed"] for r in staged.checks.collect()}
    assert checks == {JAN: True, "i94_feb16_sub.parquet": False}
    assert staged.facts().count() == 8


def test_out_of_range_numbers_are_missing_or_reject_the_month(spark):
    # Made-up out-of-range values: codes too large for an integer become NULL codes.
    staged = stage_extracts(extracts_df(spark, raw_rows(overrides={5: {"i94visa": 1e12, "i94res": 3e10}}))).facts()
    row = staged.filter(F.col("admnum") == 90000000003).first()
    assert (row["i94visa"], row["i94res"], row["i94cit"]) == (None, None, 582)
    # A key too large for a bigint or an arrival day count beyond range fails the month.
    for overrides in ({5: {"admnum": 1e20}}, {5: {"arrdate": 1e15}}):
        with pytest.raises(StagingError):
            stage_month(extracts_df(spark, raw_rows(overrides=overrides)), JANUARY)
