"""The monthly cycle and the multi-month backfill as Spark jobs.

Order of a run: create namespaces and tables; stage and validate arrivals; load the
passing months into the partitioned fact table; load the code tables and the temperature
history; write the temperature summary; check that the eight tables are non-empty; then
write the four monthly reports. A failed validation or check raises before any report is
written. Every write replaces its target (a month's partition or a whole table), so a
rerun changes nothing.

Staging of any number of months is one pass: the raw lines are deduplicated with one
shuffle and written as Parquet under the session's shared checkpoint folder, the
per-extract checks read that copy, and the passing months are written in one
partitioned insert.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators.quality import (
    Check,
    QueryCheck,
    column_drift,
    measure_checks,
    measure_months,
    non_empty_checks,
    residence_code_view,
    run_checks,
    run_query_checks,
)
from wayfarer.operators.staging import (
    FACT_TABLE_SQL,
    STAGED_LINE_COLUMNS,
    StagedExtracts,
    StagingError,
    checks_of_every_extract,
    describe_failure,
    extract_checks,
    kept_lines,
    to_facts,
)
from wayfarer.period import Period
from wayfarer.plans import reports
from wayfarer.sinks.catalog import (
    Warehouse,
    load_code_tables,
    load_entries,
    load_temperatures,
    loaded_months,
    prepare,
    read_facts,
    replace_table,
    withdraw_table,
    write_report,
)
from wayfarer.sources.tables import RawTables
from wayfarer.workspace import save_for_run

log = logging.getLogger(__name__)

# Columns of all monthly reports together.
REPORT_ROWS = (
    "table_name string, country_name string, entry_channel string, gender string, state_name string, trip_reason string, "
    "average_age double, average_stay bigint, count bigint, visitor_count bigint, mean_temp double, stddev_temp double"
)

# Concurrent report writes; each is a small job over a cached aggregate.
REPORT_WRITERS = 8


@dataclass
class StageOutcome:
    """Per-extract outcome of a staging pass."""

    staged: StagedExtracts
    checks: list[dict]
    passed: list[str] = field(default_factory=list)
    failed: dict[str, str] = field(default_factory=dict)

    def facts_of(self, extract_files: list[str]) -> DataFrame:
        return to_facts(self.staged.lines.filter(F.col("extract_file").isin(extract_files)))


def stage_pass(extracts: DataFrame, periods: list[Period] | None = None) -> StageOutcome:
    """Deduplicates and validates the given periods' extracts (all extracts when None) in one pass.

    The kept lines are written once as Parquet to a fresh folder under the session's
    shared checkpoint folder and read back: the checks and the load then read that copy
    (each only the columns it needs) rather than shuffling the raw lines twice, and a lost
    executor does not force the deduplication to rerun. The filter on extract names
    reaches the raw Parquet scan.
    """
    source = extracts
    names: list[str] = []
    if periods is not None:
        names = list(dict.fromkeys(p.extract_file for p in periods))
        source = extracts.filter(F.col("extract_file").isin(names))
    lines = save_for_run(kept_lines(source).select(*STAGED_LINE_COLUMNS), "kept_lines")
    checks = extract_checks(lines)
    staged = StagedExtracts(lines=lines, checks=checks if names else checks_of_every_extract(checks, extracts))
    rows = [r.asDict() for r in staged.checks.collect()]
    outcome = StageOutcome(staged=staged, checks=rows)
    seen = set()
    for r in rows:
        seen.add(r["extract_file"])
        if r["passed"]:
            outcome.passed.append(r["extract_file"])
        else:
            outcome.failed[r["extract_file"]] = describe_failure(r)
    for name in names:
        if name not in seen:
            outcome.failed[name] = "no line remains"
    return outcome


@dataclass
class LoadReport:
    """``loaded`` names a period once for each time it was loaded."""

    loaded: list[Period]
    failed: dict[Period, str]
    fact_rows: dict[Period, int]


def load_months(spark: SparkSession, extracts: DataFrame, periods: list[Period], wh: Warehouse) -> LoadReport:
    """Stages the periods and loads the passing ones, each replacing its own month.

    Neighbouring periods share one staging pass; a period that recurs starts a new pass
    and is staged and loaded again. A failing period leaves the fact table as it was and
    is reported.
    """
    passes: list[list[Period]] = []
    for period in periods:
        if not passes or period in passes[-1]:
            passes.append([])
        passes[-1].append(period)
    total = LoadReport(loaded=[], failed={}, fact_rows={})
    for one_pass in passes:
        report = _load_pass(spark, extracts, one_pass, wh)
        total.loaded += report.loaded
        total.failed |= report.failed
        total.fact_rows |= report.fact_rows
    return total


def _load_pass(spark: SparkSession, extracts: DataFrame, periods: list[Period], wh: Warehouse) -> LoadReport:
    outcome = stage_pass(extracts, periods)
    by_name = {p.extract_file: p for p in periods}
    passing = [n for n in outcome.passed if n in by_name]
    if passing:
        load_entries(spark, outcome.facts_of(passing), wh)
    rows = {r["extract_file"]: r["kept_lines"] for r in outcome.checks}
    failed = {by_name[n]: why for n, why in outcome.failed.items() if n in by_name}
    for period, why in failed.items():
        log.warning("period %s not loaded: %s", period, why)
    return LoadReport(
        loaded=[by_name[n] for n in passing],
        failed=failed,
        fact_rows={by_name[n]: rows[n] for n in passing},
    )


def load_reference_data(spark: SparkSession, tables: RawTables, wh: Warehouse) -> None:
    """Loads the code tables and the temperature history, then writes the summary from the loaded history."""
    load_code_tables(spark, wh, tables.code_tables())
    load_temperatures(spark, wh, tables.temperatures)
    write_temperature_summary(spark, wh)


def write_temperature_summary(spark: SparkSession, wh: Warehouse) -> DataFrame:
    summary = reports.temp_summary(spark.table(wh.temperature_table))
    replace_table(summary, wh.summary_table)
    return spark.table(wh.summary_table)


def quality_gate(spark: SparkSession, wh: Warehouse, extra_checks: list[Check] | None = None) -> DataFrame:
    """Checks that the eight base tables are non-empty (plus any extra checks); raises on failure.

    Extra checks name a base table, or ``residence_codes`` for residences beside the country codes.
    """
    tables = {short: spark.table(full) for short, full in wh.base_tables().items()}
    tables["residence_codes"] = residence_code_view(tables["us_entries"], tables["country_codes"])
    base = list(wh.base_tables())
    checks = non_empty_checks(base) + list(extra_checks or [])
    return run_checks(spark, tables, checks)


def catalog_inputs(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    return {
        "facts": read_facts(spark, wh),
        "countries": spark.table(wh.code_table("country")),
        "channels": spark.table(wh.code_table("entry_channel")),
        "states": spark.table(wh.code_table("state")),
        "reasons": spark.table(wh.code_table("trip_reason")),
        "summary": spark.table(wh.summary_table),
    }


def write_month_reports(spark: SparkSession, wh: Warehouse, period: Period) -> list[str]:
    """Writes the four reports of one month from the catalog tables."""
    i = catalog_inputs(spark, wh)
    frames = reports.monthly_reports(
        i["facts"], i["countries"], i["channels"], i["states"], i["reasons"], i["summary"], period
    )
    return [write_report(df, wh, period, name) for name, df in frames.items()]


def write_reports_for_months(spark: SparkSession, wh: Warehouse, periods: list[Period]) -> dict[Period, list[str]]:
    """Writes the four reports of many months from one aggregation per report.

    Each report is aggregated once over every month and cached (it is small: one row per
    month and group); each month's table is then a slice of it without the month columns.
    """
    if not periods:
        return {}
    i = catalog_inputs(spark, wh)
    wanted = [(p.year, p.month) for p in periods]
    facts = i["facts"].filter(
        F.struct(F.col("arrival_year").cast("int"), F.col("arrival_month").cast("int")).isin(
            *[F.struct(F.lit(y), F.lit(m)) for y, m in wanted]
        )
    )
    all_months = {
        "demographics_by_channel": reports.demographics_by_channel(facts, i["channels"], None),
        "length_of_stay": reports.length_of_stay(facts, i["countries"], None),
        "state_trip_reasons": reports.state_trip_reasons(facts, i["states"], i["reasons"], None),
        "freqs_and_mean_temps": reports.visitors_and_home_climate(facts, i["countries"], i["summary"], None),
    }
    cached = {name: df.persist() for name, df in all_months.items()}
    tasks = []
    for p in periods:
        for name, df in cached.items():
            month = df.filter((F.col("arrival_year") == p.year) & (F.col("arrival_month") == p.month))
            tasks.append((p, name, month.drop("arrival_year", "arrival_month")))
    written: dict[Period, list[str]] = {}
    try:
        # Each write is a small independent Spark job; submitting them from a few threads
        # lets the scheduler run them side by side instead of one after another.
        with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
            results = list(pool.map(lambda t: (t[0], write_report(t[2], wh, t[0], t[1])), tasks))
        for p, table in results:
            written.setdefault(p, []).append(table)
    finally:
        for df in cached.values():
            df.unpersist()
    return written


def write_custom_reports(spark: SparkSession, wh: Warehouse, name: str, template: str) -> DataFrame:
    """Writes a report template's result for every loaded month as ``{mon}{yyyy}_{name}``.

    The template reads the base tables by their short names and takes ``:year`` and ``:month``.
    Returned are the rows of all written tables after the table they are from.
    """
    views = {short: spark.table(full) for short, full in wh.base_tables().items()}
    months = loaded_months(spark, wh)
    parts = []
    for period in months:
        table = write_report(reports.run_report_sql(spark, template, period, views), wh, period, name)
        parts.append(spark.table(table).select(F.lit(table.split(".")[1]).alias("table_name"), "*"))
    if not parts:  # the columns, without a row
        empty = reports.run_report_sql(spark, template, Period(2000, 1), views).filter(F.lit(False))
        return empty.select(F.lit("").alias("table_name"), "*")
    return reduce(DataFrame.unionByName, parts)


def report_loaded_months(spark: SparkSession, wh: Warehouse, periods: list[Period] | None = None) -> DataFrame:
    """Writes the four reports of loaded months (all by default) from the warehouse's tables alone.

    The rows of all written tables are returned after the table they are from; columns
    that a report lacks are NULL.
    """
    months = loaded_months(spark, wh)
    missing = [str(p) for p in periods or [] if p not in months]
    if missing:
        raise ValueError(f"months without facts: {', '.join(missing)}")
    written = write_reports_for_months(spark, wh, months if periods is None else periods)
    parts = [spark.table(t).select(F.lit(t.split(".")[1]).alias("table_name"), "*") for tables in written.values() for t in tables]
    columns = [F.col(c).cast(t).alias(c) for c, t in (x.split() for x in REPORT_ROWS.split(", "))]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, spark.createDataFrame([], REPORT_ROWS)).select(*columns)


def publish_if_checked(spark: SparkSession, wh: Warehouse, checks: list[QueryCheck]) -> DataFrame:
    """Runs checks written as queries on the loaded tables, then writes all monthly reports if every one passes."""
    results = run_query_checks(spark, wh.base_tables(), checks)
    failed = [f"{r['check_name']} on {r['table_name']}" for r in results.filter("not passed").collect()]
    if failed:
        log.warning("no report written, failed checks: %s", ", ".join(failed))
    else:
        write_reports_for_months(spark, wh, loaded_months(spark, wh))
    return results


def publish_steady_months(spark: SparkSession, wh: Warehouse, limit: float) -> DataFrame:
    """Writes the reports of months in which no fact column shifted since the month before.

    Reports that an earlier run wrote for a month that did shift are withdrawn.
    """
    drift = save_for_run(column_drift(read_facts(spark, wh), limit), "column-drift")
    shifted: dict[Period, list[str]] = {}
    for r in drift.filter("not passed").collect():  # at most eight a month
        shifted.setdefault(Period(r["period_year"], r["period_month"]), []).append(r["column_name"])
    for period, columns in shifted.items():
        log.warning("period %s has no reports, shifted columns: %s", period, ", ".join(sorted(columns)))
        for name in reports.REPORT_NAMES:
            withdraw_table(spark, wh.report_table(period, name))
    write_reports_for_months(spark, wh, [p for p in loaded_months(spark, wh) if p not in shifted])
    return drift


CHECKED_MONTHS = "period_year int, period_month int, check_name string, observed double, passed boolean, reports_written int"


def publish_checked_months(spark: SparkSession, wh: Warehouse, checks: list[Check]) -> DataFrame:
    """Writes the four reports of each loaded month that passes all checks.

    Checks on the fact table see one month at a time, those on other base tables the whole
    table. A month that fails keeps its facts; reports that an earlier run wrote for it are
    withdrawn under another name. One row per month and check is returned.
    """
    tables = {short: spark.table(full) for short, full in wh.base_tables().items()}
    of_months = [c for c in checks if c.table == "us_entries"]
    others = [c for c in checks if c.table != "us_entries"]
    results: dict[Period, list[tuple]] = {p: [] for p in loaded_months(spark, wh)}
    if of_months:
        for r in measure_months(tables["us_entries"], of_months).collect():  # a row per month and check
            results[Period(int(r["arrival_year"]), int(r["arrival_month"]))].append((r["check_name"], r["observed"], r["passed"]))
    if others:
        for r in measure_checks(tables, others).collect():
            for rows in results.values():
                rows.append((r["check_name"], r["observed"], r["passed"]))
    passing = []
    for period, rows in results.items():
        failed = [name for name, _, passed in rows if not passed]
        if failed:
            log.warning("period %s has no reports, failed checks: %s", period, ", ".join(failed))
            for name in reports.REPORT_NAMES:
                withdraw_table(spark, wh.report_table(period, name))
        else:
            passing.append(period)
    written = write_reports_for_months(spark, wh, passing)
    out = [(p.year, p.month, *row, len(written.get(p, []))) for p, rows in results.items() for row in rows]
    return spark.createDataFrame(out, CHECKED_MONTHS)


def warehouse_tables(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The base tables and monthly reports that the warehouse holds, each with its namespace's role and its row count."""
    roles = {wh.immigration: "immigration", wh.temperature: "temperature", wh.outputs: "outputs"}
    of_months = [wh.report_table(p, name) for p in loaded_months(spark, wh) for name in reports.REPORT_NAMES]
    names = [t for t in [*wh.base_tables().values(), *of_months] if spark.catalog.tableExists(t)]
    counts = [(roles[ns], name, n) for (ns, name), n in ((t.split("."), n) for t, n in table_row_counts(spark, names).items())]
    return spark.createDataFrame(counts, "namespace string, table_name string, row_count bigint")


def run_month(
    spark: SparkSession, tables: RawTables, period: Period, wh: Warehouse, extra_checks: list[Check] | None = None
) -> dict[str, int]:
    """One monthly cycle. Raises ``StagingError`` or ``QualityCheckError`` before any report."""
    prepare(spark, wh)
    report = load_months(spark, tables.extracts, [period], wh)
    if period in report.failed:
        raise StagingError(f"{period}: {report.failed[period]}")
    load_reference_data(spark, tables, wh)
    quality_gate(spark, wh, extra_checks)
    written = write_month_reports(spark, wh, period)
    return table_row_counts(spark, list(wh.base_tables().values()) + written)


def table_row_counts(spark: SparkSession, tables: list[str]) -> dict[str, int]:
    """Row counts of several tables in one Spark job (one small aggregation per table)."""
    parts = [spark.table(t).agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("table"), "n") for t in tables]
    combined = parts[0]
    for p in parts[1:]:
        combined = combined.unionByName(p)
    return {r["table"]: int(r["n"]) for r in combined.collect()}


@dataclass
class BackfillRow:
    extract_file: str
    period_year: int | None
    period_month: int | None
    status: str
    fact_rows: int
    reports_written: int
    reason: str | None = None


def backfill(
    spark: SparkSession, tables: RawTables, wh: Warehouse, extra_checks: list[Check] | None = None
) -> list[BackfillRow]:
    """Runs the cycle for every extract in one pass; each extract is validated on its own.

    Passing months replace their partitions, failing months are left unloaded and
    reported with the reason, the summary is written once, and each passing month gets
    its four reports.
    """
    prepare(spark, wh)
    outcome = stage_pass(tables.extracts, None)
    load_reference_data(spark, tables, wh)
    checks = {r["extract_file"]: r for r in outcome.checks}
    written: dict[Period, list[str]] = {}
    if outcome.passed:
        # With no passing extract there is nothing to load or report, and the run
        # reports every extract as failed instead of tripping the non-empty check.
        load_entries(spark, outcome.facts_of(outcome.passed), wh)
        quality_gate(spark, wh, extra_checks)
        passing_periods = [Period(checks[n]["period_year"], checks[n]["period_month"]) for n in outcome.passed]
        written = write_reports_for_months(spark, wh, passing_periods)
    out = []
    for name, r in sorted(checks.items()):
        ok = name in outcome.passed
        period = Period(r["period_year"], r["period_month"]) if ok else None
        out.append(
            BackfillRow(
                extract_file=name,
                period_year=r["period_year"],
                period_month=r["period_month"],
                status="loaded" if ok else "failed",
                fact_rows=int(r["kept_lines"]) if ok else 0,
                reports_written=len(written.get(period, [])) if ok else 0,
                reason=None if ok else outcome.failed.get(name),
            )
        )
    return out


def quarantine_and_accept(spark: SparkSession, extracts: DataFrame, wh: Warehouse, accepted_root: str) -> DataFrame:
    """Writes every rejected line with its reason to the quarantine table, and loads the rest; returns the quarantine.

    The accepted lines are written to ``accepted_root``, partitioned by extract. They are
    unique and within their period, so each month's facts are made from them as they are.
    """
    from wayfarer.plans.audits import accepted_lines, quarantine_invalid_records

    prepare(spark, wh)
    table = f"{wh.immigration}.quarantine"
    replace_table(quarantine_invalid_records(extracts), table)
    accepted = accepted_lines(extracts).drop("period_year", "period_month", "wrong_period", "arrival_outside")
    accepted.write.mode("overwrite").partitionBy("extract_file").parquet(accepted_root)
    load_entries(spark, to_facts(spark.read.schema(accepted.schema).parquet(accepted_root)), wh, by_month=True)
    return spark.table(table)


# Reference SQL (DuckDB) for what the loading jobs leave in the catalog.

FACT_TABLE_CONTENT_SQL = FACT_TABLE_SQL + "SELECT * FROM facts"

STAGED_JANUARY_2016_SQL = FACT_TABLE_SQL + "SELECT * FROM facts WHERE arrival_year = 2016 AND arrival_month = 1"

CODE_TABLE_ROWS_SQL = """
SELECT 'country' AS code_table, CAST(code AS VARCHAR) AS code, country_name AS label FROM country_codes
UNION ALL SELECT 'port', code, port_name FROM port_codes
UNION ALL SELECT 'entry_channel', CAST(code AS VARCHAR), entry_channel FROM entry_channel_codes
UNION ALL SELECT 'state', code, state_name FROM state_codes
UNION ALL SELECT 'trip_reason', CAST(code AS VARCHAR), trip_reason FROM trip_reason_codes
"""

TEMPERATURE_HISTORY_SQL = "SELECT * FROM city_temperatures"

TABLE_CHECK_QUERIES_SQL = FACT_TABLE_SQL + """
, row_counts AS (
    SELECT 'us_entries' AS table_name, count(*) AS n FROM facts UNION ALL SELECT 'country_codes', count(*) FROM country_codes
    UNION ALL SELECT 'port_codes', count(*) FROM port_codes UNION ALL SELECT 'entry_channel_codes', count(*) FROM entry_channel_codes
    UNION ALL SELECT 'state_codes', count(*) FROM state_codes UNION ALL SELECT 'trip_reason_codes', count(*) FROM trip_reason_codes
    UNION ALL SELECT 'full_temperature_data', count(*) FROM city_temperatures
    UNION ALL SELECT 'temp_summary', count(DISTINCT country) FROM city_temperatures)
SELECT table_name, 'row_count' AS check_name, CAST(n AS DOUBLE) AS observed_number, NULL AS observed_text, n > 0 AS passed FROM row_counts
UNION ALL SELECT 'us_entries', 'mean_age', avg(i94bir), NULL, coalesce(avg(i94bir) BETWEEN 18 AND 65, false) FROM facts
UNION ALL SELECT 'us_entries', 'unknown_gender_share', CASE WHEN count(*) > 0 THEN count_if(gender IS NULL) / count(*) END, NULL,
                 count(*) > 0 AND count_if(gender IS NULL) <= 0.1 * count(*) FROM facts
UNION ALL SELECT 'full_temperature_data', 'first_month', NULL, min(dt), coalesce(min(dt) >= '1900-01-01', false) FROM city_temperatures
UNION ALL SELECT 'country_codes', 'upper_case', NULL, CAST(bool_and(country_name = upper(country_name)) AS VARCHAR), coalesce(bool_and(country_name = upper(country_name)), false) FROM country_codes
"""

QUALITY_CHECKS_SQL = FACT_TABLE_SQL + """
SELECT 'us_entries' AS table_name, count(*) AS row_count, count(*) > 0 AS passed FROM facts
UNION ALL SELECT 'country_codes', count(*), count(*) > 0 FROM country_codes
UNION ALL SELECT 'port_codes', count(*), count(*) > 0 FROM port_codes
UNION ALL SELECT 'entry_channel_codes', count(*), count(*) > 0 FROM entry_channel_codes
UNION ALL SELECT 'state_codes', count(*), count(*) > 0 FROM state_codes
UNION ALL SELECT 'trip_reason_codes', count(*), count(*) > 0 FROM trip_reason_codes
UNION ALL SELECT 'full_temperature_data', count(*), count(*) > 0 FROM city_temperatures
UNION ALL SELECT 'temp_summary', count(DISTINCT country), count(DISTINCT country) > 0 FROM city_temperatures
"""

CUSTOM_QUALITY_CHECKS_SQL = FACT_TABLE_SQL + """
SELECT 'non_empty' AS check_name, count(*) AS observed, count(*) > 0 AS passed FROM facts
UNION ALL SELECT 'no_null_keys', COALESCE(count_if(admnum IS NULL), 0), COALESCE(count_if(admnum IS NULL), 0) = 0
                 FROM facts
UNION ALL SELECT 'unique_keys_per_month', count(*) - count(DISTINCT (admnum, arrival_year, arrival_month)),
                 count(*) - count(DISTINCT (admnum, arrival_year, arrival_month)) = 0 FROM facts
UNION ALL SELECT 'valid_gender', COALESCE(count_if(gender IS NOT NULL AND gender NOT IN ('M', 'F', 'X', 'U')), 0),
                 COALESCE(count_if(gender IS NOT NULL AND gender NOT IN ('M', 'F', 'X', 'U')), 0) = 0 FROM facts
UNION ALL SELECT 'known_residence', count(*), count(*) = 0 FROM facts
                 WHERE i94res IS NOT NULL AND i94res NOT IN (SELECT code FROM country_codes)
UNION ALL SELECT 'country_codes_unique', count(*) - count(DISTINCT code), count(*) - count(DISTINCT code) = 0
                 FROM country_codes
"""

BACKFILL_YEAR_SQL = FACT_TABLE_SQL + """
SELECT c.extract_file, CAST(c.period_year AS INTEGER) AS period_year, CAST(c.period_month AS INTEGER) AS period_month,
       CASE WHEN p.extract_file IS NOT NULL THEN 'loaded' ELSE 'failed' END AS status,
       CASE WHEN p.extract_file IS NOT NULL THEN c.kept_lines ELSE 0 END AS fact_rows,
       CASE WHEN p.extract_file IS NOT NULL THEN 4 ELSE 0 END AS reports_written
FROM extract_checks c
LEFT JOIN (SELECT DISTINCT extract_file FROM passing_lines) p USING (extract_file)
UNION ALL SELECT extract_file, period_year, period_month, 'failed', 0, 0 FROM empty_extracts
"""

MONTHLY_CYCLE_TABLES_SQL = FACT_TABLE_SQL + """
, jan AS (SELECT * FROM facts WHERE arrival_year = 2016 AND arrival_month = 1),
summary AS (SELECT upper(country) AS country_name, avg(averagetemperature) AS mean_temp FROM city_temperatures
            GROUP BY country)
SELECT 'us_entries' AS table_name, count(*) AS row_count FROM jan
UNION ALL SELECT 'country_codes', count(*) FROM country_codes
UNION ALL SELECT 'port_codes', count(*) FROM port_codes
UNION ALL SELECT 'entry_channel_codes', count(*) FROM entry_channel_codes
UNION ALL SELECT 'state_codes', count(*) FROM state_codes
UNION ALL SELECT 'trip_reason_codes', count(*) FROM trip_reason_codes
UNION ALL SELECT 'full_temperature_data', count(*) FROM city_temperatures
UNION ALL SELECT 'temp_summary', count(*) FROM summary
UNION ALL SELECT 'jan2016_demographics_by_channel', count(*) FROM
    (SELECT DISTINCT i94mode, gender FROM jan WHERE i94bir > 0 AND i94mode IS NOT NULL)
UNION ALL SELECT 'jan2016_length_of_stay', count(*) FROM (SELECT DISTINCT i94res FROM jan WHERE length_of_stay >= 0)
UNION ALL SELECT 'jan2016_state_trip_reasons', count(*) FROM
    (SELECT DISTINCT i94addr, i94visa FROM jan WHERE i94visa IS NOT NULL)
UNION ALL SELECT 'jan2016_freqs_and_mean_temps', count(*) FROM
    (SELECT DISTINCT i94res FROM jan) d JOIN country_codes c ON c.code = d.i94res
    JOIN summary t ON rtrim(c.country_name) = rtrim(t.country_name)
"""

GATED_MONTHLY_REPORTS_SQL = FACT_TABLE_SQL + """
, months AS (SELECT arrival_year, arrival_month, count(*) AS n, count(*) - count(gender) AS unknown FROM facts GROUP BY 1, 2),
measured AS (SELECT *, coalesce(n / lag(n) OVER (ORDER BY arrival_year, arrival_month), 1) AS ratio FROM months),
gated AS (SELECT *, CASE WHEN unknown / n <= 0.1 AND ratio >= 0.9 THEN 4 ELSE 0 END AS reports_written FROM measured)
SELECT arrival_year AS period_year, arrival_month AS period_month, 'non_empty' AS check_name, CAST(n AS DOUBLE) AS observed, n > 0 AS passed, reports_written FROM gated
UNION ALL SELECT arrival_year, arrival_month, 'unknown_gender_share', unknown / n, unknown / n <= 0.1, reports_written FROM gated
UNION ALL SELECT arrival_year, arrival_month, 'volume_ratio', ratio, ratio >= 0.9, reports_written FROM gated
"""

LASTING_WAREHOUSE_SQL = FACT_TABLE_SQL + """
, summary AS (SELECT upper(country) AS country_name FROM city_temperatures GROUP BY country),
report_rows AS (
    SELECT DISTINCT arrival_year, arrival_month, 'demographics_by_channel' AS report, i94mode AS a, gender AS b FROM facts WHERE i94bir > 0 AND i94mode IS NOT NULL
    UNION ALL SELECT DISTINCT arrival_year, arrival_month, 'length_of_stay', i94res, NULL FROM facts WHERE length_of_stay >= 0
    UNION ALL SELECT DISTINCT arrival_year, arrival_month, 'state_trip_reasons', i94visa, coalesce('=' || i94addr, '') FROM facts WHERE i94visa IS NOT NULL
    UNION ALL SELECT arrival_year, arrival_month, 'freqs_and_mean_temps', i94res, NULL FROM (SELECT DISTINCT arrival_year, arrival_month, i94res FROM facts) d
              JOIN country_codes c ON c.code = d.i94res JOIN summary t ON rtrim(c.country_name) = rtrim(t.country_name)),
expected AS (SELECT * FROM (SELECT DISTINCT arrival_year, arrival_month FROM facts),
             (VALUES ('demographics_by_channel'), ('length_of_stay'), ('state_trip_reasons'), ('freqs_and_mean_temps')) v(report))
SELECT 'immigration' AS namespace, 'us_entries' AS table_name, count(*) AS row_count FROM facts
UNION ALL SELECT 'immigration', 'country_codes', count(*) FROM country_codes
UNION ALL SELECT 'immigration', 'port_codes', count(*) FROM port_codes
UNION ALL SELECT 'immigration', 'entry_channel_codes', count(*) FROM entry_channel_codes
UNION ALL SELECT 'immigration', 'state_codes', count(*) FROM state_codes
UNION ALL SELECT 'immigration', 'trip_reason_codes', count(*) FROM trip_reason_codes
UNION ALL SELECT 'temperature', 'full_temperature_data', count(*) FROM city_temperatures
UNION ALL SELECT 'temperature', 'temp_summary', count(*) FROM summary
UNION ALL SELECT 'outputs', lower(strftime(make_date(e.arrival_year, e.arrival_month, 1), '%b%Y')) || '_' || e.report, count(r.report)
          FROM expected e LEFT JOIN report_rows r USING (arrival_year, arrival_month, report) GROUP BY e.arrival_year, e.arrival_month, e.report
"""
