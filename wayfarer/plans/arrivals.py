"""Analyses of the admission fact table.

Every function takes the fact rows (``operators.staging.fact_table`` or the loaded
fact table) and small code tables. Each aggregates first and labels afterwards, so
labels never merge groups. Windows run only over aggregated rows (one row per group),
never over raw facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.cleaning import MISSING_SENTINEL
from wayfarer.functions.codes import code_to_text, text_to_code
from wayfarer.operators.lookups import lookup_inner, lookup_left
from wayfarer.operators.staging import FACT_TABLE_SQL
from wayfarer.period import Period
from wayfarer.plans.reports import PERIOD_KEYS, filter_period, visitors_and_home_climate
from wayfarer.schemas import FACT_COLUMNS
from wayfarer.workspace import save_for_run

Y, M = "arrival_year", "arrival_month"


def _count(alias: str = "admissions") -> Column:
    return F.count(F.lit(1)).alias(alias)


def _share(part: Column, whole: Column) -> Column:
    """part / whole as a double, NULL when whole is 0."""
    return F.when(whole > 0, part.cast("double") / whole)


def arrival_date(facts: DataFrame) -> Column:
    return F.make_date(F.col(Y).cast("int"), F.col(M).cast("int"), F.col("arrival_day").cast("int"))


def arrivals_by_citizenship(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Admissions per month and citizenship code, with the country label."""
    agg = facts.groupBy(Y, M, "i94cit").agg(_count())
    return lookup_left(agg, countries, "i94cit", "country_name").select(Y, M, "i94cit", "country_name", "admissions")


def citizenship_residence_mismatch(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Per residence code, the share of admissions whose citizenship is another country."""
    agg = (
        facts.filter(F.col("i94res").isNotNull())
        .groupBy("i94res")
        .agg(
            _count(),
            F.count("i94cit").alias("compared"),
            F.count_if(F.col("i94cit").isNotNull() & (F.col("i94cit") != F.col("i94res"))).alias("mismatched"),
        )
        .withColumn("mismatch_share", _share(F.col("mismatched"), F.col("compared")))
    )
    return lookup_left(agg, countries, "i94res", "country_name").select(
        "i94res", "country_name", "admissions", "compared", "mismatched", "mismatch_share"
    )


def monthly_arrivals_by_channel(facts: DataFrame, channels: DataFrame) -> DataFrame:
    """Admissions per month and channel code with the channel's share of the month."""
    agg = facts.groupBy(Y, M, "i94mode").agg(_count())
    month_total = F.sum("admissions").over(Window.partitionBy(Y, M))
    agg = agg.withColumn("share", F.col("admissions") / month_total)
    return lookup_left(agg, channels, "i94mode", "entry_channel").select(
        Y, M, "i94mode", "entry_channel", "admissions", "share"
    )


def daily_arrivals_by_channel(facts: DataFrame) -> DataFrame:
    """Admissions per arrival date and channel code; days without arrivals give no row."""
    return facts.groupBy(arrival_date(facts).alias("arrival_date"), "i94mode").agg(_count())


def top_residence_countries(facts: DataFrame, countries: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` residence codes with most admissions per month, ties by smaller code."""
    agg = facts.filter(F.col("i94res").isNotNull()).groupBy(Y, M, "i94res").agg(_count())
    w = Window.partitionBy(Y, M).orderBy(F.desc("admissions"), F.asc("i94res"))
    top = agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return lookup_left(top, countries, "i94res", "country_name").select(
        Y, M, F.col("rank").cast("int"), "i94res", "country_name", "admissions"
    )


def _month_index(year: Column, month: Column) -> Column:
    return year.cast("long") * 12 + month.cast("long") - 1


def month_over_month(rows: DataFrame, key: str) -> DataFrame:
    """Monthly row counts per ``key`` value beside the previous calendar month's.

    ``rows`` carries ``arrival_year`` and ``arrival_month``. Rows with a NULL key are left
    out of the counts but still mark their month as loaded. The previous count is 0 when
    that month is loaded but lacks the value, and NULL when no row of that month is
    loaded at all. One aggregation serves both the counts and the set of loaded months,
    so the input is read once.
    """
    all_counts = rows.groupBy(key, Y, M).agg(_count()).withColumn("_idx", _month_index(F.col(Y), F.col(M)))
    counts = all_counts.filter(F.col(key).isNotNull())
    previous = counts.select(key, (F.col("_idx") + 1).alias("_idx"), F.col("admissions").alias("_prev"))
    loaded = all_counts.select(F.col("_idx").alias("_loaded_idx")).distinct()
    out = counts.join(previous, [key, "_idx"], "left").join(loaded, F.col("_idx") - 1 == F.col("_loaded_idx"), "left")
    prev = F.when(F.col("_prev").isNotNull(), F.col("_prev")).when(F.col("_loaded_idx").isNotNull(), F.lit(0))
    return out.select(
        key,
        Y,
        M,
        "admissions",
        prev.cast("long").alias("previous_admissions"),
        (F.col("admissions") - prev).cast("long").alias("change"),
    )


def residence_month_over_month(facts: DataFrame) -> DataFrame:
    """Monthly admissions per residence code beside the previous calendar month's."""
    return month_over_month(facts, "i94res")


def cumulative_arrivals_by_residence(facts: DataFrame) -> DataFrame:
    """Year-to-date admissions per residence code at the end of each loaded month."""
    counts = facts.filter(F.col("i94res").isNotNull()).groupBy("i94res", Y, M).agg(_count())
    w = Window.partitionBy("i94res", Y).orderBy(M).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("year_to_date", F.sum("admissions").over(w)).select(
        "i94res", Y, M, "admissions", "year_to_date"
    )


def weekday_arrival_pattern(facts: DataFrame, channels: DataFrame) -> DataFrame:
    """Admissions per channel and weekday (1 Monday to 7 Sunday) with the weekday's share."""
    weekday = (F.weekday(arrival_date(facts)) + 1).cast("int").alias("weekday")
    agg = facts.groupBy("i94mode", weekday).agg(_count())
    total = F.sum("admissions").over(Window.partitionBy("i94mode"))
    agg = agg.withColumn("share", F.col("admissions") / total)
    return lookup_left(agg, channels, "i94mode", "entry_channel").select(
        "i94mode", "weekday", "entry_channel", "admissions", "share"
    )


def visitors_climate_correlation(facts: DataFrame, countries: DataFrame, summary: DataFrame) -> DataFrame:
    """Per month, Pearson correlation across matched countries of visitors and mean temperature."""
    points = visitors_and_home_climate(facts, countries, summary, None).filter(F.col("mean_temp").isNotNull())
    agg = points.groupBy(Y, M).agg(
        F.count(F.lit(1)).alias("points"),
        F.corr("visitor_count", "mean_temp").alias("_corr"),
        F.var_pop("visitor_count").alias("_vx"),
        F.var_pop("mean_temp").alias("_vy"),
    )
    valid = (F.col("points") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0) & ~F.isnan("_corr")
    corr = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_corr")))
    return agg.select(Y, M, "points", F.when(valid, corr).alias("correlation"))


def arrival_month_home_climate(facts: DataFrame, countries: DataFrame, normals: DataFrame) -> DataFrame:
    """Visitors per residence and month beside the home country's normal for that calendar month.

    ``normals`` is ``climate.monthly_climate_normals``; its country text is upper-cased and
    compared with the label ignoring trailing blanks on both sides.
    """
    agg = facts.groupBy(Y, M, "i94res").agg(_count("visitor_count"))
    labelled = lookup_inner(agg, countries, "i94res", "country_name")
    right = normals.select(
        F.rtrim(F.upper("country")).alias("_name"),
        F.col("calendar_month").alias("_cm"),
        F.col("mean_temp").alias("normal_temp"),
    )
    cond = (F.rtrim(labelled["country_name"]) == right["_name"]) & (labelled[M] == right["_cm"])
    return labelled.join(right, cond, "inner").select(Y, M, "country_name", "visitor_count", "normal_temp")


def unmatched_residence_codes(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Residence and citizenship codes the country table lacks, with rows and months seen."""
    per_month = facts.select(
        Y,
        M,
        F.explode(
            F.array(
                F.struct(F.lit("residence").alias("role"), F.col("i94res").alias("code")),
                F.struct(F.lit("citizenship").alias("role"), F.col("i94cit").alias("code")),
            )
        ).alias("r"),
    ).select(Y, M, "r.role", "r.code")
    per_month = per_month.filter(F.col("code").isNotNull()).groupBy("role", "code", Y, M).agg(_count())
    unknown = per_month.join(countries.select("code"), "code", "left_anti")
    return unknown.groupBy("role", "code").agg(
        F.sum("admissions").alias("admissions"), F.count(F.lit(1)).alias("months")
    ).select("role", F.col("code").cast("int"), "admissions", "months")


def countries_without_climate(facts: DataFrame, countries: DataFrame, summary: DataFrame) -> DataFrame:
    """Labelled residence codes whose label finds no temperature summary row."""
    agg = facts.groupBy("i94res").agg(_count())
    labelled = lookup_inner(agg, countries, "i94res", "country_name")
    names = summary.select(F.rtrim("country_name").alias("_name")).distinct()
    return labelled.join(names, F.rtrim(labelled["country_name"]) == names["_name"], "left_anti").select(
        "i94res", "country_name", "admissions"
    )


def unknown_state_codes(facts: DataFrame, states: DataFrame) -> DataFrame:
    """State texts matching no code exactly, flagged when trimming and upper-casing would match."""
    agg = facts.filter(F.col("i94addr").isNotNull()).groupBy("i94addr").agg(_count())
    codes = states.select(F.col("code").alias("_code"))
    unknown = agg.join(codes, agg["i94addr"] == codes["_code"], "left_anti")
    near = states.select(F.col("code").alias("_near"))
    out = unknown.join(near, F.upper(F.trim(unknown["i94addr"])) == near["_near"], "left")
    return out.select("i94addr", "admissions", F.col("_near").isNotNull().alias("near_match"))


def state_trip_reason_matrix(facts: DataFrame, states: DataFrame, period: Period | None) -> DataFrame:
    """One row per state text with a column per trip reason (1 business, 2 leisure, 3 study)."""
    keys = [] if period is not None else list(PERIOD_KEYS)
    kept = filter_period(facts, period).filter(F.col("i94visa").isNotNull())
    visa = F.col("i94visa")
    agg = kept.groupBy(*keys, "i94addr").agg(
        F.count_if(visa == 1).alias("business"),
        F.count_if(visa == 2).alias("leisure"),
        F.count_if(visa == 3).alias("study"),
        _count("total"),
    )
    return lookup_left(agg, states, "i94addr", "state_name").select(
        *keys, "i94addr", "state_name", "business", "leisure", "study", "total"
    )


def channel_gender_rollup(facts: DataFrame) -> DataFrame:
    """Admissions and mean age at four levels: detail, channel, month and all.

    One grouping-sets aggregation covers the first three levels: Spark expands each row
    once per level and aggregates them in a single shuffle. The overall row is a global
    aggregate of the month rows, so it exists (with 0 admissions) even without facts.
    """
    keys = [Y, M, "i94mode", "gender"]
    sets = [keys, [Y, M, "i94mode"], [Y, M]]
    agg = facts.groupingSets(sets, *keys).agg(
        _count(),
        F.sum("i94bir").alias("_age_sum"),
        F.count("i94bir").alias("_age_n"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "channel").otherwise("month")
    mean_age = F.when(F.col("_age_n") > 0, F.col("_age_sum") / F.col("_age_n"))
    levels = agg.select(level.alias("level"), *keys, "admissions", mean_age.alias("mean_age"), "_age_sum", "_age_n")
    months = levels.filter(F.col("level") == "month")
    overall = months.agg(
        F.coalesce(F.sum("admissions"), F.lit(0)).cast("long").alias("admissions"),
        F.sum("_age_sum").alias("_s"),
        F.sum("_age_n").alias("_n"),
    ).select(
        F.lit("all").alias("level"),
        *[F.lit(None).cast(t).alias(c) for c, t in [(Y, "long"), (M, "long"), ("i94mode", "int"), ("gender", "string")]],
        "admissions",
        F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("mean_age"),
    )
    return levels.drop("_age_sum", "_age_n").unionByName(overall)


def repeat_admissions_across_months(facts: DataFrame) -> DataFrame:
    """Admission numbers present in two or more arrival months."""
    per_month = facts.groupBy("admnum", Y, M).agg(F.collect_set("i94res").alias("_res"))
    period_text = F.format_string("%04d-%02d", F.col(Y).cast("int"), F.col(M).cast("int"))
    agg = per_month.groupBy("admnum").agg(
        F.count(F.lit(1)).alias("months"),
        F.sort_array(F.collect_list(period_text)).alias("periods"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_res")))).cast("long").alias("residences"),
    )
    return agg.filter(F.col("months") >= 2)


def top_destinations_by_residence(facts: DataFrame, states: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent destination state texts per residence code."""
    agg = (
        facts.filter(F.col("i94res").isNotNull() & F.col("i94addr").isNotNull())
        .groupBy("i94res", "i94addr")
        .agg(_count())
    )
    w = Window.partitionBy("i94res").orderBy(F.desc("admissions"), F.asc("i94addr"))
    top = agg.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return lookup_left(top, states, "i94addr", "state_name").select(
        "i94res", F.col("rank").cast("int"), "i94addr", "state_name", "admissions"
    )


def gender_mix_by_state(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Admissions by gender per destination state text, with the female share of F and M."""
    g = F.col("gender")
    agg = facts.groupBy("i94addr").agg(
        _count(),
        F.count_if(g == "F").alias("female"),
        F.count_if(g == "M").alias("male"),
        F.count_if(g.isin("X", "U")).alias("other"),
        F.count_if(g.isNull()).alias("unknown"),
    )
    agg = agg.withColumn("female_share", _share(F.col("female"), F.col("female") + F.col("male")))
    return lookup_left(agg, states, "i94addr", "state_name").select(
        "i94addr", "state_name", "admissions", "female", "male", "other", "unknown", "female_share"
    )


def stratified_sample_entries(facts: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable sample: each fact row is kept with probability ``fraction``.

    The draw is a hash of the row's key and the seed, not a random number generator, so
    a recomputed partition (after a lost executor) picks exactly the same rows. Every
    month is sampled at the same rate on its own rows.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    bits = 53
    h = F.xxhash64(F.col("admnum"), F.col(Y), F.col(M), F.lit(int(seed)))
    u = F.shiftrightunsigned(h, 64 - bits).cast("double") / float(1 << bits)
    return facts.filter(u < F.lit(float(fraction))).select(*FACT_COLUMNS)


# Stay bands: label and inclusive upper bound, after the two special bands.
STAY_BANDS = [("0", 0), ("1-3", 3), ("4-7", 7), ("8-14", 14), ("15-30", 30), ("31-90", 90), ("91-180", 180)]


def stay_band(c: Column) -> Column:
    expr = F.when(c == -9999, "none").when(c < 0, "negative")
    for label, upper in STAY_BANDS:
        expr = expr.when(c <= upper, label)
    return expr.otherwise("181+")


def stay_distribution_by_trip_reason(facts: DataFrame, reasons: DataFrame) -> DataFrame:
    """Histogram of stay bands per trip reason code."""
    agg = facts.groupBy("i94visa", stay_band(F.col("length_of_stay")).alias("stay_band")).agg(_count())
    return lookup_left(agg, reasons, "i94visa", "trip_reason").select("i94visa", "trip_reason", "stay_band", "admissions")


def median_stay_by_residence(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Exact median and mean stay per residence code, for stays of 0 days or more.

    ``median`` keeps a count per distinct value, so its memory follows the number of
    distinct stay lengths, not the number of rows.
    """
    kept = facts.filter(F.col("i94res").isNotNull() & (F.col("length_of_stay") >= 0))
    agg = kept.groupBy("i94res").agg(
        _count("stays"),
        F.median("length_of_stay").cast("double").alias("median_stay"),
        F.avg("length_of_stay").alias("mean_stay"),
    )
    return lookup_left(agg, countries, "i94res", "country_name").select(
        "i94res", "country_name", "stays", "median_stay", "mean_stay"
    )


# Relative accuracy of the approximate percentiles: 1 / 10,000 of the rank.
PERCENTILE_ACCURACY = 10_000


def approx_stay_quantiles(facts: DataFrame) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile stays per month and trip reason."""
    kept = facts.filter(F.col("length_of_stay") >= 0)
    agg = kept.groupBy(Y, M, "i94visa").agg(
        _count("stays"),
        F.percentile_approx("length_of_stay", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        Y,
        M,
        "i94visa",
        "stays",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
        F.col("_q")[2].cast("long").alias("p99"),
    )


def approx_distinct_admissions(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct admission numbers per residence code (HyperLogLog++), beside the row count.

    An estimate above the row count is lowered to it, since distinct values never
    exceed rows.
    """
    agg = (
        facts.filter(F.col("i94res").isNotNull())
        .groupBy("i94res")
        .agg(_count(), F.approx_count_distinct("admnum", rsd).alias("_est"))
    )
    return agg.select("i94res", "admissions", F.least("_est", "admissions").cast("long").alias("distinct_admissions"))


# Age bands by whole years of age: label and exclusive upper bound.
AGE_BANDS = [("0-17", 18), ("18-29", 30), ("30-44", 45), ("45-64", 65)]


def age_band(c: Column) -> Column:
    whole = F.floor(c)
    expr = F.when(c.isNull(), "unknown")
    for label, upper in AGE_BANDS:
        expr = expr.when(whole < upper, label)
    return expr.otherwise("65+")


def age_band_by_gender(facts: DataFrame) -> DataFrame:
    """Admissions per month, gender and age band."""
    return facts.groupBy(Y, M, "gender", age_band(F.col("i94bir")).alias("age_band")).agg(_count())


def open_stays_by_residence(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Per month and residence code, admissions with no departure on file."""
    agg = (
        facts.filter(F.col("i94res").isNotNull())
        .groupBy(Y, M, "i94res")
        .agg(_count(), F.count_if(F.col("length_of_stay") == -9999).alias("open_stays"))
        .withColumn("open_share", F.col("open_stays") / F.col("admissions"))
    )
    return lookup_left(agg, countries, "i94res", "country_name").select(
        Y, M, "i94res", "country_name", "admissions", "open_stays", "open_share"
    )


def preview_entries(facts: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` facts with the smallest admission numbers, ascending (a top-n, not a full sort)."""
    return facts.orderBy(F.asc("admnum")).limit(n).select(*FACT_COLUMNS)


LEGACY_CODE_COLUMNS = ["i94visa", "i94cit", "i94res", "i94mode"]


def legacy_text_codes(facts: DataFrame) -> DataFrame:
    """The four codes in their legacy text form and whether each parses back unchanged."""
    texts = {f"{c}_text": code_to_text(F.col(c)) for c in LEGACY_CODE_COLUMNS}
    out = facts.withColumns(texts)
    ok = F.lit(True)
    for c in LEGACY_CODE_COLUMNS:
        ok = ok & text_to_code(F.col(f"{c}_text")).eqNullSafe(F.col(c))
    return out.select("admnum", *texts.keys(), ok.alias("roundtrip_ok"))


def travellers_present_by_day(facts: DataFrame, states: DataFrame) -> DataFrame:
    """Travellers in each destination state on every day of the loaded months.

    Facts are counted once per state, arrival day and stay; those counts become arrivals and
    departures, and running sums over one row per state and day give who is still there. A
    departure before the arrival isn't counted. Missing departures are kept apart.
    """
    stay = F.col("length_of_stay")
    counted = facts.groupBy("i94addr", arrival_date(facts).alias("day"), "length_of_stay").agg(_count("n"))
    counted = save_for_run(counted, "stays-by-day")
    first, last = (F.lit(d).cast("date") for d in counted.agg(F.min("day"), F.max("day")).first())
    none = F.lit(0).cast("long")

    def events(rows: DataFrame, day: Column, arrivals: Column, departures: Column, without: Column) -> DataFrame:
        return rows.select("i94addr", day.alias("day"), arrivals.alias("arrivals"), departures.alias("departures"), without.alias("without"))

    every_day = events(counted.select("i94addr").distinct(), F.explode(F.sequence(first, last)), none, none, none)
    open_stay = stay == MISSING_SENTINEL
    arriving = events(counted.filter((stay >= 0) | open_stay), F.col("day"), F.col("n"), none, F.when(open_stay, F.col("n")).otherwise(none))
    leaving = events(counted.filter(stay >= 0), F.date_add("day", stay.cast("int")), none, F.col("n"), none).filter(F.col("day") <= last)
    daily = every_day.unionByName(arriving).unionByName(leaving).groupBy("i94addr", "day")
    daily = daily.agg(*(F.sum(c).alias(c) for c in ("arrivals", "departures", "without")))
    so_far = Window.partitionBy("i94addr").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    present = F.sum(F.col("arrivals") - F.col("without") - F.col("departures")).over(so_far)
    daily = daily.withColumns({"present": present, "without_departure": F.sum("without").over(so_far)})
    return lookup_left(daily, states, "i94addr", "state_name").select(
        "day", "i94addr", "state_name", "arrivals", "departures", "present", "without_departure"
    )


def stay_survival_by_trip_reason(facts: DataFrame, reasons: DataFrame, as_of: str = "2016-12-31") -> DataFrame:
    """Share of travellers still in the country after each number of days, per trip reason.

    Travellers without a departure by ``as_of`` are followed up to that day, so open stays
    count as long as they are known to have lasted. Arrivals after it and negative stays
    are left out.
    """
    seen = F.date_diff(F.lit(as_of).cast("date"), F.make_date(*(F.col(f"arrival_{x}").cast("int") for x in ("year", "month", "day"))))
    stay = F.col("length_of_stay")
    left = (stay != -9999) & (stay <= seen)
    followed = facts.filter((seen >= 0) & ((stay >= 0) | (stay == -9999)))
    days = followed.groupBy("i94visa", F.when(left, stay).otherwise(seen).cast("bigint").alias("stay_days")).agg(
        F.count(F.lit(1)).alias("followed"), F.count_if(left).alias("departures")
    )
    by_reason = Window.partitionBy("i94visa")  # one row a day
    at_risk = F.sum("followed").over(by_reason.orderBy(F.desc("stay_days")))
    leavings = days.withColumn("at_risk", at_risk).filter("departures > 0")
    share = F.product(1 - F.col("departures") / F.col("at_risk")).over(by_reason.orderBy("stay_days"))
    labelled = lookup_left(leavings.withColumn("remaining_share", share), reasons, "i94visa", "trip_reason")
    return labelled.select("i94visa", "stay_days", "trip_reason", "at_risk", "departures", "remaining_share")



# Reference SQL (DuckDB) over the fact-table CTEs of operators.staging.FACT_TABLE_SQL.

ARRIVALS_BY_CITIZENSHIP_SQL = FACT_TABLE_SQL + """
SELECT d.arrival_year, d.arrival_month, d.i94cit, c.country_name, d.admissions
FROM (SELECT arrival_year, arrival_month, i94cit, count(*) AS admissions FROM facts
      GROUP BY arrival_year, arrival_month, i94cit) d
LEFT JOIN country_codes c ON c.code = d.i94cit
"""

CITIZENSHIP_RESIDENCE_MISMATCH_SQL = FACT_TABLE_SQL + """
SELECT d.i94res, c.country_name, d.admissions, d.compared, d.mismatched,
       CASE WHEN d.compared > 0 THEN d.mismatched / d.compared END AS mismatch_share
FROM (SELECT i94res, count(*) AS admissions, count(i94cit) AS compared,
             count_if(i94cit IS NOT NULL AND i94cit <> i94res) AS mismatched
      FROM facts WHERE i94res IS NOT NULL GROUP BY i94res) d
LEFT JOIN country_codes c ON c.code = d.i94res
"""

MONTHLY_ARRIVALS_BY_CHANNEL_SQL = FACT_TABLE_SQL + """
SELECT d.arrival_year, d.arrival_month, d.i94mode, c.entry_channel, d.admissions,
       d.admissions / sum(d.admissions) OVER (PARTITION BY d.arrival_year, d.arrival_month) AS share
FROM (SELECT arrival_year, arrival_month, i94mode, count(*) AS admissions FROM facts
      GROUP BY arrival_year, arrival_month, i94mode) d
LEFT JOIN entry_channel_codes c ON c.code = d.i94mode
"""

DAILY_ARRIVALS_BY_CHANNEL_SQL = FACT_TABLE_SQL + """
SELECT make_date(arrival_year, arrival_month, arrival_day) AS arrival_date, i94mode, count(*) AS admissions
FROM facts GROUP BY 1, 2
"""

TOP_RESIDENCE_COUNTRIES_SQL = FACT_TABLE_SQL + """
SELECT d.arrival_year, d.arrival_month, d.rank, d.i94res, c.country_name, d.admissions FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY arrival_year, arrival_month
                                      ORDER BY admissions DESC, i94res) AS INTEGER) AS rank
    FROM (SELECT arrival_year, arrival_month, i94res, count(*) AS admissions FROM facts
          WHERE i94res IS NOT NULL GROUP BY 1, 2, 3)) d
LEFT JOIN country_codes c ON c.code = d.i94res
WHERE d.rank <= 10
"""

RESIDENCE_MONTH_OVER_MONTH_SQL = FACT_TABLE_SQL + """
, counts AS (SELECT i94res, arrival_year, arrival_month, count(*) AS admissions,
                    arrival_year * 12 + arrival_month - 1 AS idx
             FROM facts WHERE i94res IS NOT NULL GROUP BY 1, 2, 3),
loaded AS (SELECT DISTINCT arrival_year * 12 + arrival_month - 1 AS idx FROM facts)
SELECT c.i94res, c.arrival_year, c.arrival_month, c.admissions,
       CASE WHEN p.admissions IS NOT NULL THEN p.admissions WHEN l.idx IS NOT NULL THEN 0 END AS previous_admissions,
       c.admissions - CASE WHEN p.admissions IS NOT NULL THEN p.admissions WHEN l.idx IS NOT NULL THEN 0 END AS change
FROM counts c
LEFT JOIN counts p ON p.i94res = c.i94res AND p.idx = c.idx - 1
LEFT JOIN loaded l ON l.idx = c.idx - 1
"""

CUMULATIVE_ARRIVALS_BY_RESIDENCE_SQL = FACT_TABLE_SQL + """
SELECT i94res, arrival_year, arrival_month, admissions,
       sum(admissions) OVER (PARTITION BY i94res, arrival_year ORDER BY arrival_month
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS year_to_date
FROM (SELECT i94res, arrival_year, arrival_month, count(*) AS admissions FROM facts
      WHERE i94res IS NOT NULL GROUP BY 1, 2, 3)
"""

WEEKDAY_ARRIVAL_PATTERN_SQL = FACT_TABLE_SQL + """
SELECT d.i94mode, d.weekday, c.entry_channel, d.admissions,
       d.admissions / sum(d.admissions) OVER (PARTITION BY d.i94mode) AS share
FROM (SELECT i94mode, CAST(isodow(make_date(arrival_year, arrival_month, arrival_day)) AS INTEGER) AS weekday,
             count(*) AS admissions FROM facts GROUP BY 1, 2) d
LEFT JOIN entry_channel_codes c ON c.code = d.i94mode
"""

UNMATCHED_RESIDENCE_CODES_SQL = FACT_TABLE_SQL + """
, roles AS (
    SELECT 'residence' AS role, i94res AS code, arrival_year, arrival_month FROM facts
    UNION ALL
    SELECT 'citizenship' AS role, i94cit AS code, arrival_year, arrival_month FROM facts)
SELECT role, code, count(*) AS admissions, count(DISTINCT (arrival_year, arrival_month)) AS months
FROM roles WHERE code IS NOT NULL AND code NOT IN (SELECT code FROM country_codes)
GROUP BY role, code
"""

COUNTRIES_WITHOUT_CLIMATE_SQL = FACT_TABLE_SQL + """
SELECT d.i94res, c.country_name, d.admissions
FROM (SELECT i94res, count(*) AS admissions FROM facts GROUP BY i94res) d
JOIN country_codes c ON c.code = d.i94res
WHERE rtrim(c.country_name) NOT IN (SELECT rtrim(upper(country)) FROM city_temperatures)
"""

UNKNOWN_STATE_CODES_SQL = FACT_TABLE_SQL + """
SELECT i94addr, count(*) AS admissions,
       upper(trim(i94addr)) IN (SELECT code FROM state_codes) AS near_match
FROM facts WHERE i94addr IS NOT NULL AND i94addr NOT IN (SELECT code FROM state_codes)
GROUP BY i94addr
"""

STATE_TRIP_REASON_MATRIX_SQL = FACT_TABLE_SQL + """
SELECT d.i94addr, s.state_name, d.business, d.leisure, d.study, d.total
FROM (SELECT i94addr, count_if(i94visa = 1) AS business, count_if(i94visa = 2) AS leisure,
             count_if(i94visa = 3) AS study, count(*) AS total
      FROM facts WHERE arrival_year = 2016 AND arrival_month = 1 AND i94visa IS NOT NULL
      GROUP BY i94addr) d
LEFT JOIN state_codes s ON s.code = d.i94addr
"""

CHANNEL_GENDER_ROLLUP_SQL = FACT_TABLE_SQL + """
SELECT 'detail' AS level, arrival_year, arrival_month, i94mode, gender, count(*) AS admissions,
       avg(i94bir) AS mean_age FROM facts GROUP BY arrival_year, arrival_month, i94mode, gender
UNION ALL
SELECT 'channel', arrival_year, arrival_month, i94mode, NULL, count(*), avg(i94bir)
FROM facts GROUP BY arrival_year, arrival_month, i94mode
UNION ALL
SELECT 'month', arrival_year, arrival_month, NULL, NULL, count(*), avg(i94bir)
FROM facts GROUP BY arrival_year, arrival_month
UNION ALL
SELECT 'all', NULL, NULL, NULL, NULL, count(*), avg(i94bir) FROM facts
"""

REPEAT_ADMISSIONS_ACROSS_MONTHS_SQL = FACT_TABLE_SQL + """
SELECT admnum, count(DISTINCT (arrival_year, arrival_month)) AS months,
       list_sort(list(DISTINCT printf('%04d-%02d', arrival_year, arrival_month))) AS periods,
       count(DISTINCT i94res) AS residences
FROM facts GROUP BY admnum HAVING count(DISTINCT (arrival_year, arrival_month)) >= 2
"""

TOP_DESTINATIONS_BY_RESIDENCE_SQL = FACT_TABLE_SQL + """
SELECT d.i94res, d.rank, d.i94addr, s.state_name, d.admissions FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY i94res ORDER BY admissions DESC, i94addr) AS INTEGER) AS rank
    FROM (SELECT i94res, i94addr, count(*) AS admissions FROM facts
          WHERE i94res IS NOT NULL AND i94addr IS NOT NULL GROUP BY 1, 2)) d
LEFT JOIN state_codes s ON s.code = d.i94addr
WHERE d.rank <= 3
"""

GENDER_MIX_BY_STATE_SQL = FACT_TABLE_SQL + """
SELECT d.i94addr, s.state_name, d.admissions, d.female, d.male, d.other, d.unknown,
       CASE WHEN d.female + d.male > 0 THEN d.female / (d.female + d.male) END AS female_share
FROM (SELECT i94addr, count(*) AS admissions, count_if(gender = 'F') AS female, count_if(gender = 'M') AS male,
             count_if(gender IN ('X', 'U')) AS other, count_if(gender IS NULL) AS unknown
      FROM facts GROUP BY i94addr) d
LEFT JOIN state_codes s ON s.code = d.i94addr
"""

STAY_DISTRIBUTION_BY_TRIP_REASON_SQL = FACT_TABLE_SQL + """
SELECT d.i94visa, r.trip_reason, d.stay_band, d.admissions
FROM (SELECT i94visa,
             CASE WHEN length_of_stay = -9999 THEN 'none' WHEN length_of_stay < 0 THEN 'negative'
                  WHEN length_of_stay = 0 THEN '0' WHEN length_of_stay <= 3 THEN '1-3'
                  WHEN length_of_stay <= 7 THEN '4-7' WHEN length_of_stay <= 14 THEN '8-14'
                  WHEN length_of_stay <= 30 THEN '15-30' WHEN length_of_stay <= 90 THEN '31-90'
                  WHEN length_of_stay <= 180 THEN '91-180' ELSE '181+' END AS stay_band,
             count(*) AS admissions
      FROM facts GROUP BY 1, 2) d
LEFT JOIN trip_reason_codes r ON r.code = d.i94visa
"""

MEDIAN_STAY_BY_RESIDENCE_SQL = FACT_TABLE_SQL + """
SELECT d.i94res, c.country_name, d.stays, d.median_stay, d.mean_stay
FROM (SELECT i94res, count(*) AS stays, CAST(quantile_cont(length_of_stay, 0.5) AS DOUBLE) AS median_stay,
             avg(length_of_stay) AS mean_stay
      FROM facts WHERE i94res IS NOT NULL AND length_of_stay >= 0 GROUP BY i94res) d
LEFT JOIN country_codes c ON c.code = d.i94res
"""

AGE_BAND_BY_GENDER_SQL = FACT_TABLE_SQL + """
SELECT arrival_year, arrival_month, gender,
       CASE WHEN i94bir IS NULL THEN 'unknown' WHEN floor(i94bir) < 18 THEN '0-17'
            WHEN floor(i94bir) < 30 THEN '18-29' WHEN floor(i94bir) < 45 THEN '30-44'
            WHEN floor(i94bir) < 65 THEN '45-64' ELSE '65+' END AS age_band,
       count(*) AS admissions
FROM facts GROUP BY 1, 2, 3, 4
"""

OPEN_STAYS_BY_RESIDENCE_SQL = FACT_TABLE_SQL + """
SELECT d.arrival_year, d.arrival_month, d.i94res, c.country_name, d.admissions, d.open_stays,
       d.open_stays / d.admissions AS open_share
FROM (SELECT arrival_year, arrival_month, i94res, count(*) AS admissions,
             count_if(length_of_stay = -9999) AS open_stays
      FROM facts WHERE i94res IS NOT NULL GROUP BY 1, 2, 3) d
LEFT JOIN country_codes c ON c.code = d.i94res
"""

PREVIEW_ENTRIES_SQL = FACT_TABLE_SQL + """
SELECT * FROM facts WHERE arrival_year = 2016 AND arrival_month = 1 ORDER BY admnum LIMIT 5
"""

LEGACY_TEXT_CODES_SQL = FACT_TABLE_SQL + """
SELECT admnum,
       COALESCE(printf('%.1f', CAST(i94visa AS DOUBLE)), 'nan') AS i94visa_text,
       COALESCE(printf('%.1f', CAST(i94cit AS DOUBLE)), 'nan') AS i94cit_text,
       COALESCE(printf('%.1f', CAST(i94res AS DOUBLE)), 'nan') AS i94res_text,
       COALESCE(printf('%.1f', CAST(i94mode AS DOUBLE)), 'nan') AS i94mode_text,
       true AS roundtrip_ok
FROM facts WHERE arrival_year = 2016 AND arrival_month = 1
"""

ARRIVAL_MONTH_HOME_CLIMATE_SQL = FACT_TABLE_SQL + """
, normals AS (SELECT country, CAST(substr(dt, 6, 2) AS INTEGER) AS calendar_month,
                     avg(averagetemperature) AS mean_temp
              FROM city_temperatures GROUP BY 1, 2)
SELECT d.arrival_year, d.arrival_month, c.country_name, d.visitor_count, n.mean_temp AS normal_temp
FROM (SELECT arrival_year, arrival_month, i94res, count(*) AS visitor_count FROM facts GROUP BY 1, 2, 3) d
JOIN country_codes c ON c.code = d.i94res
JOIN normals n ON rtrim(upper(n.country)) = rtrim(c.country_name) AND n.calendar_month = d.arrival_month
"""

VISITORS_CLIMATE_CORRELATION_SQL = FACT_TABLE_SQL + """
, summary AS (SELECT upper(country) AS country_name, avg(averagetemperature) AS mean_temp
              FROM city_temperatures GROUP BY country),
points AS (
    SELECT d.arrival_year, d.arrival_month, CAST(d.visitor_count AS DOUBLE) AS x, t.mean_temp AS y
    FROM (SELECT arrival_year, arrival_month, i94res, count(*) AS visitor_count FROM facts GROUP BY 1, 2, 3) d
    JOIN country_codes c ON c.code = d.i94res
    JOIN summary t ON rtrim(c.country_name) = rtrim(t.country_name)
    WHERE t.mean_temp IS NOT NULL)
SELECT arrival_year, arrival_month, count(*) AS points,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM points GROUP BY 1, 2
"""

DECODE_ENTRIES_SQL = FACT_TABLE_SQL + """
SELECT f.*, cc.country_name AS citizenship_country, rc.country_name AS residence_country,
       ch.entry_channel, s.state_name, r.trip_reason
FROM facts f
LEFT JOIN country_codes cc ON cc.code = f.i94cit
LEFT JOIN country_codes rc ON rc.code = f.i94res
LEFT JOIN entry_channel_codes ch ON ch.code = f.i94mode
LEFT JOIN state_codes s ON s.code = f.i94addr
LEFT JOIN trip_reason_codes r ON r.code = f.i94visa
"""

TRAVELLERS_PRESENT_BY_DAY_SQL = FACT_TABLE_SQL + """
, stays AS (SELECT i94addr, make_date(arrival_year, arrival_month, arrival_day) AS arrived, length_of_stay FROM facts),
days AS (SELECT CAST(unnest(generate_series(min(arrived), max(arrived), INTERVAL 1 DAY)) AS DATE) AS day FROM stays)
SELECT d.day, a.i94addr, (SELECT state_name FROM state_codes WHERE code = a.i94addr) AS state_name,
       count_if(s.arrived = d.day) AS arrivals,
       count_if(s.length_of_stay >= 0 AND s.arrived + CAST(s.length_of_stay AS INTEGER) = d.day) AS departures,
       count_if(s.arrived <= d.day AND s.length_of_stay >= 0 AND s.arrived + CAST(s.length_of_stay AS INTEGER) > d.day) AS present,
       count_if(s.arrived <= d.day AND s.length_of_stay = -9999) AS without_departure
FROM days d CROSS JOIN (SELECT DISTINCT i94addr FROM stays) a
LEFT JOIN stays s ON s.i94addr IS NOT DISTINCT FROM a.i94addr AND (s.length_of_stay >= 0 OR s.length_of_stay = -9999)
GROUP BY d.day, a.i94addr
"""

STAY_SURVIVAL_BY_TRIP_REASON_SQL = FACT_TABLE_SQL + """
, followed AS (
    SELECT i94visa, length_of_stay AS stay, DATE '2016-12-31' - make_date(arrival_year, arrival_month, arrival_day) AS seen
    FROM facts WHERE (length_of_stay >= 0 OR length_of_stay = -9999)),
ends AS (SELECT i94visa, CASE WHEN stay <> -9999 AND stay <= seen THEN stay ELSE seen END AS days, stay <> -9999 AND stay <= seen AS departed
         FROM followed WHERE seen >= 0),
steps AS (
    SELECT a.i94visa, a.days, a.departures, (SELECT count(*) FROM ends e WHERE e.i94visa IS NOT DISTINCT FROM a.i94visa AND e.days >= a.days) AS at_risk
    FROM (SELECT i94visa, days, count(*) AS departures FROM ends WHERE departed GROUP BY i94visa, days) a)
SELECT i94visa, CAST(days AS BIGINT) AS stay_days, (SELECT trip_reason FROM trip_reason_codes WHERE code = i94visa) AS trip_reason, at_risk, departures,
       product(1 - departures / at_risk) OVER (PARTITION BY i94visa ORDER BY days) AS remaining_share
FROM steps
"""
