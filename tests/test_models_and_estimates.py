"""Models, sampling and approximate aggregates, checked against exact or held-out results."""

import math
import os

import pytest
from pyspark.sql import functions as F

from wayfarer.operators.staging import fact_table, stage_extracts
from wayfarer.plans import arrivals, lines, models
from wayfarer.sources.tables import read_arrival_extracts


@pytest.fixture(scope="module")
def facts(spark, test_data_root):
    return fact_table(read_arrival_extracts(spark, os.path.join(test_data_root, "sf0.01"))).cache()


def test_departure_model_beats_trip_reason_rates(facts):
    scores = models.departure_missing_model(facts).cache()
    assert scores.count() == facts.filter(F.col("arrival_month") >= 10).count()
    bad = scores.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count()
    assert bad == 0
    auc = models.area_under_roc(scores, facts)
    baseline = models.area_under_roc(models.trip_reason_rate_baseline(facts), facts)
    assert auc >= 0.60 and auc >= baseline + 0.02


def test_stay_model_beats_the_median(facts):
    predictions = models.stay_length_model(facts).cache()
    kept = facts.filter((F.col("length_of_stay") >= 0) & (F.col("arrival_month") >= 10))
    assert predictions.count() == kept.count()
    assert predictions.filter(F.col("predicted_stay") < 0).count() == 0
    model_error, baseline_error = models.median_stay_baseline_error(facts, predictions)
    assert model_error <= 0.9 * baseline_error


def test_forecast_backtest_on_the_last_month(facts):
    last = facts.agg(F.max(F.col("arrival_year") * 12 + F.col("arrival_month"))).first()[0]
    history = facts.filter(F.col("arrival_year") * 12 + F.col("arrival_month") < last)
    forecast = models.arrival_forecast_by_residence(history)
    actual = facts.filter(F.col("arrival_year") * 12 + F.col("arrival_month") == last).groupBy("i94res").count()
    joined = forecast.join(actual, "i94res")
    row = joined.agg(
        F.avg(F.abs(F.col("forecast_admissions") - F.col("count"))).alias("trend"),
        F.avg(F.abs(F.col("count") * 0.0)).alias("zero"),
        F.avg("count").alias("level"),
    ).first()
    assert forecast.filter(F.col("forecast_admissions") < 0).count() == 0
    assert row["trend"] < row["level"]


def test_sample_is_repeatable_and_within_bounds(facts):
    a = arrivals.stratified_sample_entries(facts, 0.05, seed=3)
    b = arrivals.stratified_sample_entries(facts, 0.05, seed=3)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.count() == a.distinct().count()
    assert a.subtract(facts).count() == 0
    per_month = dict(facts.groupBy("arrival_month").count().collect())
    got = dict(a.groupBy("arrival_month").count().collect())
    for month, n in per_month.items():
        bound = 4 * math.sqrt(n * 0.05 * 0.95) + 1
        assert abs(got.get(month, 0) - n * 0.05) <= bound


def test_approx_quantiles_respect_the_rank_error(facts):
    got = arrivals.approx_stay_quantiles(facts).collect()
    stays = facts.filter(F.col("length_of_stay") >= 0)
    for r in got[:10]:
        group = stays.filter(
            (F.col("arrival_month") == r["arrival_month"]) & F.col("i94visa").eqNullSafe(r["i94visa"])
        )
        n = r["stays"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            below = group.filter(F.col("length_of_stay") < v).count()
            at_most = group.filter(F.col("length_of_stay") <= v).count()
            assert below <= q * n + 0.01 * n and at_most >= q * n - 0.01 * n


def test_approx_distinct_within_five_percent(facts):
    exact = dict(
        facts.filter(F.col("i94res").isNotNull()).groupBy("i94res").agg(F.count_distinct("admnum")).collect()
    )
    for r in arrivals.approx_distinct_admissions(facts).collect():
        e = exact[r["i94res"]]
        assert abs(r["distinct_admissions"] - e) <= (2 if e < 40 else 0.05 * e)
        assert r["distinct_admissions"] <= r["admissions"]


def test_approx_age_quartiles_respect_the_rank_error(spark, small_dir):
    kept = stage_extracts(read_arrival_extracts(spark, small_dir)).passing_lines().cache()
    ages = {}
    for r in kept.select("visatype", "i94bir").collect():
        if r["i94bir"] is not None and r["i94bir"] >= 0:
            ages.setdefault(r["visatype"], []).append(r["i94bir"])
    got = lines.approx_age_quantiles_by_visa_type(kept).collect()
    assert {r["visatype"]: r["ages"] for r in got} == {v: len(a) for v, a in ages.items()}
    for r in got:
        group, slack = ages[r["visatype"]], 0.01 * r["ages"] + 1
        for q, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            assert sum(a < v for a in group) <= q * len(group) + slack
            assert sum(a <= v for a in group) >= q * len(group) - slack
