"""The four monthly reports and the temperature summary they use.

Each report aggregates the facts first and attaches labels afterwards. Grouping is by
code, never by label, so unknown codes and labels shared by several codes give several
rows with the same label. A report for one period filters the arrival year and month
partition columns, which prunes a partitioned fact table to one month; with
``period=None`` it covers every month and adds ``arrival_year`` and ``arrival_month``.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators.aggregates import count_by, integer_mean_by, mean_by, mean_stddev_by
from wayfarer.operators.lookups import join_on_name, lookup_inner, lookup_left, lookup_left_many
from wayfarer.operators.staging import FACT_TABLE_SQL
from wayfarer.period import Period

PERIOD_KEYS = ["arrival_year", "arrival_month"]


def filter_period(facts: DataFrame, period: Period | None) -> DataFrame:
    """Arrivals in one year and month; all rows when ``period`` is None."""
    if period is None:
        return facts
    return facts.filter((F.col("arrival_year") == period.year) & (F.col("arrival_month") == period.month))


def filter_valid_measure(df: DataFrame, c: str, minimum: float, inclusive: bool) -> DataFrame:
    """Rows whose measure is above ``minimum`` (or at least it when ``inclusive``)."""
    return df.filter(F.col(c) >= minimum) if inclusive else df.filter(F.col(c) > minimum)


def filter_code_present(df: DataFrame, c: str) -> DataFrame:
    """Rows whose code is present."""
    return df.filter(F.col(c).isNotNull())


def _keys(period: Period | None) -> list[str]:
    return [] if period is not None else list(PERIOD_KEYS)


def temp_summary(temperatures: DataFrame) -> DataFrame:
    """Mean and population deviation of temperature per country as written.

    Grouping uses the raw country text (case and accents count); the output name is that
    text upper-cased, so case variants give separate rows with one name.
    """
    summary = mean_stddev_by(temperatures, ["country"], "averagetemperature")
    return summary.select(F.upper("country").alias("country_name"), "mean_temp", "stddev_temp")


def demographics_by_channel(facts: DataFrame, channels: DataFrame, period: Period | None) -> DataFrame:
    """Mean age by entry channel and gender, for ages above 0 and a known channel code."""
    keys = _keys(period)
    kept = filter_code_present(filter_valid_measure(filter_period(facts, period), "i94bir", 0, False), "i94mode")
    agg = mean_by(kept, keys + ["i94mode", "gender"], "i94bir", "average_age")
    return lookup_left(agg, channels, "i94mode", "entry_channel").select(*keys, "entry_channel", "gender", "average_age")


def length_of_stay(facts: DataFrame, countries: DataFrame, period: Period | None, exact: bool = False) -> DataFrame:
    """Mean stay by country of residence for stays of 0 days or more.

    The default truncates the mean to whole days; ``exact=True`` gives the fraction.
    """
    keys = _keys(period)
    kept = filter_valid_measure(filter_period(facts, period), "length_of_stay", 0, True)
    agg = integer_mean_by(kept, keys + ["i94res"], "length_of_stay", "average_stay", exact=exact)
    return lookup_left(agg, countries, "i94res", "country_name").select(*keys, "country_name", "average_stay")


def state_trip_reasons(facts: DataFrame, states: DataFrame, reasons: DataFrame, period: Period | None) -> DataFrame:
    """Arrivals by destination state text and trip reason, for entries with a trip reason."""
    keys = _keys(period)
    kept = filter_code_present(filter_period(facts, period), "i94visa")
    agg = count_by(kept, keys + ["i94addr", "i94visa"])
    labelled = lookup_left_many(
        agg, [(states, "i94addr", "state_name", None), (reasons, "i94visa", "trip_reason", None)]
    )
    return labelled.select(*keys, "state_name", "trip_reason", "count")


def visitors_and_home_climate(facts: DataFrame, countries: DataFrame, summary: DataFrame, period: Period | None) -> DataFrame:
    """Visitors per country of residence beside that country's temperature statistics.

    Residence codes without a label drop, labels are matched to summary names ignoring
    trailing blanks, and a label matching several summary rows gives several rows.
    """
    keys = _keys(period)
    agg = count_by(filter_period(facts, period), keys + ["i94res"], "visitor_count")
    labelled = lookup_inner(agg, countries, "i94res", "country_name")
    matched = join_on_name(labelled, summary, "country_name")
    return matched.select(*keys, "country_name", "visitor_count", "mean_temp", "stddev_temp")


@contextmanager
def temporary_views(spark: SparkSession, views: dict[str, DataFrame]):
    """Names DataFrames for the queries resolved inside a block; the session's own views return after it."""
    own = {name: spark.table(name) for name in views if spark.catalog.tableExists(name) and spark.catalog.getTable(name).isTemporary}
    try:
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        yield
    finally:
        for name in views:
            spark.catalog.dropTempView(name)
        for name, df in own.items():
            df.createOrReplaceTempView(name)


def run_report_sql(spark, sql_text: str, period: Period, views: dict[str, DataFrame]) -> DataFrame:
    """Runs a user-supplied report query for one period.

    ``sql_text`` names its inputs as views and takes the period through the named
    parameters ``:year`` and ``:month``; ``views`` maps view names to DataFrames. The
    parameters are bound by Spark, never pasted into the text.
    """
    with temporary_views(spark, views):
        return spark.sql(sql_text, args={"year": period.year, "month": period.month})


# A report template: admissions of a month by entry channel, and those still in the country.
OPEN_STAYS_BY_CHANNEL_TEMPLATE = """
SELECT c.entry_channel, count(*) AS admissions, count_if(e.length_of_stay = -9999) AS open_stays
FROM us_entries e LEFT JOIN entry_channel_codes c ON c.code = e.i94mode
WHERE e.arrival_year = :year AND e.arrival_month = :month
GROUP BY e.i94mode, c.entry_channel
"""

# A report template: admissions and mean age of a month by trip reason and entry channel.
REASONS_BY_CHANNEL_TEMPLATE = """
SELECT e.i94visa, e.i94mode, r.trip_reason, count(*) AS admissions, avg(e.i94bir) FILTER (WHERE e.i94bir > 0) AS average_age
FROM us_entries e LEFT JOIN trip_reason_codes r ON r.code = e.i94visa
WHERE e.arrival_year = :year AND e.arrival_month = :month
GROUP BY e.i94visa, e.i94mode, r.trip_reason
"""

# Report name suffixes, in the order the monthly cycle writes them.
REPORT_NAMES = ["demographics_by_channel", "length_of_stay", "state_trip_reasons", "freqs_and_mean_temps"]


def monthly_reports(facts, countries, channels, states, reasons, summary, period: Period | None) -> dict[str, DataFrame]:
    """The four reports of one month (or of every month when ``period`` is None), keyed by
    table-name suffix."""
    return {
        "demographics_by_channel": demographics_by_channel(facts, channels, period),
        "length_of_stay": length_of_stay(facts, countries, period),
        "state_trip_reasons": state_trip_reasons(facts, states, reasons, period),
        "freqs_and_mean_temps": visitors_and_home_climate(facts, countries, summary, period),
    }


# Reference SQL (DuckDB) for the reports of January 2016 and of all months, over the
# fact-table CTEs of operators.staging.FACT_TABLE_SQL and the raw input tables.

TEMP_SUMMARY_SQL = """
SELECT upper(country) AS country_name, avg(averagetemperature) AS mean_temp,
       stddev_pop(averagetemperature) AS stddev_temp
FROM city_temperatures GROUP BY country
"""

DEMOGRAPHICS_BY_CHANNEL_ALL_MONTHS_SQL = FACT_TABLE_SQL + """
SELECT d.arrival_year, d.arrival_month, c.entry_channel, d.gender, d.average_age FROM (
    SELECT arrival_year, arrival_month, i94mode, gender, avg(i94bir) AS average_age
    FROM facts WHERE i94bir > 0 AND i94mode IS NOT NULL
    GROUP BY arrival_year, arrival_month, i94mode, gender) d
LEFT JOIN entry_channel_codes c ON c.code = d.i94mode
"""

DEMOGRAPHICS_BY_CHANNEL_SQL = FACT_TABLE_SQL + """
SELECT c.entry_channel, d.gender, d.average_age FROM (
    SELECT i94mode, gender, avg(i94bir) AS average_age
    FROM facts WHERE arrival_year = 2016 AND arrival_month = 1 AND i94bir > 0 AND i94mode IS NOT NULL
    GROUP BY i94mode, gender) d
LEFT JOIN entry_channel_codes c ON c.code = d.i94mode
"""

OPEN_STAYS_BY_CHANNEL_SQL = FACT_TABLE_SQL + """
SELECT (SELECT entry_channel FROM entry_channel_codes WHERE code = d.i94mode) AS entry_channel, d.admissions, d.open_stays
FROM (SELECT i94mode, count(*) AS admissions, count(*) FILTER (departure_year = -9999) AS open_stays
      FROM facts WHERE arrival_year = 2016 AND arrival_month = 1 GROUP BY i94mode) d
"""

REASONS_BY_CHANNEL_SQL = FACT_TABLE_SQL + """
SELECT lower(strftime(make_date(arrival_year, arrival_month, 1), '%b%Y')) || '_reasons_by_channel' AS table_name, i94visa, i94mode,
       (SELECT trip_reason FROM trip_reason_codes WHERE code = i94visa) AS trip_reason, count(*) AS admissions,
       avg(CASE WHEN i94bir > 0 THEN i94bir END) AS average_age
FROM facts GROUP BY arrival_year, arrival_month, i94visa, i94mode
"""

LENGTH_OF_STAY_ALL_MONTHS_SQL = FACT_TABLE_SQL + """
SELECT d.arrival_year, d.arrival_month, c.country_name, d.average_stay FROM (
    SELECT arrival_year, arrival_month, i94res,
           CAST(sum(length_of_stay) // count(length_of_stay) AS BIGINT) AS average_stay
    FROM facts WHERE length_of_stay >= 0
    GROUP BY arrival_year, arrival_month, i94res) d
LEFT JOIN country_codes c ON c.code = d.i94res
"""

LENGTH_OF_STAY_SQL = FACT_TABLE_SQL + """
SELECT c.country_name, d.average_stay FROM (
    SELECT i94res, CAST(sum(length_of_stay) // count(length_of_stay) AS BIGINT) AS average_stay
    FROM facts WHERE arrival_year = 2016 AND arrival_month = 1 AND length_of_stay >= 0
    GROUP BY i94res) d
LEFT JOIN country_codes c ON c.code = d.i94res
"""

LENGTH_OF_STAY_EXACT_MEAN_SQL = FACT_TABLE_SQL + """
SELECT c.country_name, d.average_stay FROM (
    SELECT i94res, avg(length_of_stay) AS average_stay
    FROM facts WHERE arrival_year = 2016 AND arrival_month = 1 AND length_of_stay >= 0
    GROUP BY i94res) d
LEFT JOIN country_codes c ON c.code = d.i94res
"""

STATE_TRIP_REASONS_ALL_MONTHS_SQL = FACT_TABLE_SQL + """
SELECT d.arrival_year, d.arrival_month, s.state_name, r.trip_reason, d.count FROM (
    SELECT arrival_year, arrival_month, i94addr, i94visa, count(*) AS count
    FROM facts WHERE i94visa IS NOT NULL
    GROUP BY arrival_year, arrival_month, i94addr, i94visa) d
LEFT JOIN state_codes s ON s.code = d.i94addr
LEFT JOIN trip_reason_codes r ON r.code = d.i94visa
"""

STATE_TRIP_REASONS_SQL = FACT_TABLE_SQL + """
SELECT s.state_name, r.trip_reason, d.count FROM (
    SELECT i94addr, i94visa, count(*) AS count
    FROM facts WHERE arrival_year = 2016 AND arrival_month = 1 AND i94visa IS NOT NULL
    GROUP BY i94addr, i94visa) d
LEFT JOIN state_codes s ON s.code = d.i94addr
LEFT JOIN trip_reason_codes r ON r.code = d.i94visa
"""

_SUMMARY_CTE = """, temp_summary AS (
    SELECT upper(country) AS country_name, avg(averagetemperature) AS mean_temp,
           stddev_pop(averagetemperature) AS stddev_temp
    FROM city_temperatures GROUP BY country)
"""

VISITORS_AND_HOME_CLIMATE_ALL_MONTHS_SQL = FACT_TABLE_SQL + _SUMMARY_CTE + """
SELECT d.arrival_year, d.arrival_month, c.country_name, d.visitor_count, t.mean_temp, t.stddev_temp
FROM (SELECT arrival_year, arrival_month, i94res, count(*) AS visitor_count FROM facts
      GROUP BY arrival_year, arrival_month, i94res) d
JOIN country_codes c ON c.code = d.i94res
JOIN temp_summary t ON rtrim(c.country_name) = rtrim(t.country_name)
"""

VISITORS_AND_HOME_CLIMATE_SQL = FACT_TABLE_SQL + _SUMMARY_CTE + """
SELECT c.country_name, d.visitor_count, t.mean_temp, t.stddev_temp
FROM (SELECT i94res, count(*) AS visitor_count FROM facts
      WHERE arrival_year = 2016 AND arrival_month = 1 GROUP BY i94res) d
JOIN country_codes c ON c.code = d.i94res
JOIN temp_summary t ON rtrim(c.country_name) = rtrim(t.country_name)
"""


def main_delivery_lines(extracts: DataFrame) -> DataFrame:
    """The lines of each extract's first (main) delivery.

    The main delivery time is one row per extract with a parseable name (at most 1,200:
    one per month of 2000-2099), so it is broadcast; other extracts cannot pass staging.
    """
    from wayfarer.sources.extracts import with_extract_period

    named = with_extract_period(extracts.select("extract_file", "delivered_at"))
    main_at = (
        named.filter(F.col("period_year").isNotNull())
        .groupBy("extract_file")
        .agg(F.min("delivered_at").alias("_main_at"))
    )
    joined = extracts.join(F.broadcast(main_at), "extract_file", "inner")
    return joined.filter(F.col("delivered_at") == F.col("_main_at")).drop("_main_at")


def _multiset_changes(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    """Per month, rows of ``after`` beyond ``before`` (added) and the reverse (removed),
    comparing the two reports as multisets of whole rows."""
    cols = before.columns
    b = before.groupBy(*cols).agg(F.count(F.lit(1)).alias("_before"))
    a = after.groupBy(*cols).agg(F.count(F.lit(1)).alias("_after"))
    cond = None
    for c in cols:
        eq = b[c].eqNullSafe(a[c])
        cond = eq if cond is None else cond & eq
    joined = b.join(a, cond, "full_outer").select(
        F.coalesce(b["arrival_year"], a["arrival_year"]).alias("arrival_year"),
        F.coalesce(b["arrival_month"], a["arrival_month"]).alias("arrival_month"),
        F.coalesce("_before", F.lit(0)).alias("_before"),
        F.coalesce("_after", F.lit(0)).alias("_after"),
    )
    return joined.groupBy("arrival_year", "arrival_month").agg(
        F.lit(name).alias("report"),
        F.sum("_before").alias("main_rows"),
        F.sum("_after").alias("final_rows"),
        F.sum(F.greatest(F.col("_after") - F.col("_before"), F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(F.col("_before") - F.col("_after"), F.lit(0))).alias("rows_removed"),
    )


def report_changes_after_late_batches(
    extracts: DataFrame, countries: DataFrame, channels: DataFrame, states: DataFrame, reasons: DataFrame,
    temperatures: DataFrame,
) -> DataFrame:
    """Per month and monthly report, how the report built from the main deliveries alone
    differs from the one built from every delivery: rows added and rows removed.

    A month whose staging fails has no report rows in that state. Each state is staged and
    written once for its four reports; the comparison runs on the aggregated report rows,
    never on facts. Both states share one written temperature summary, so its means are the
    same numbers on both sides; ages are whole years, whose sums are exact in any order.
    """
    from wayfarer.operators.staging import stage_extracts
    from wayfarer.workspace import save_for_run

    summary = save_for_run(temp_summary(temperatures), "temperature-summary")
    states_of = {
        "main": save_for_run(stage_extracts(main_delivery_lines(extracts)).facts(), "main-facts"),
        "final": save_for_run(stage_extracts(extracts).facts(), "final-facts"),
    }

    def build(facts):
        return monthly_reports(facts, countries, channels, states, reasons, summary, None)

    main, final = build(states_of["main"]), build(states_of["final"])
    parts = [_multiset_changes(main[name], final[name], name) for name in REPORT_NAMES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "arrival_year",
        "arrival_month",
        "report",
        F.col("main_rows").cast("long"),
        F.col("final_rows").cast("long"),
        F.col("rows_added").cast("long"),
        F.col("rows_removed").cast("long"),
    )
