"""Entry points: one function per job, each taking a session and a data folder.

A data folder holds the input tables as ``{name}.parquet``. Each job reads what it needs
and returns a DataFrame; jobs that write tables take their output locations from the
session (catalog and checkpoint folder) and return what they wrote, read back. Monthly
jobs default to January 2016.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators.lookups import decode_entries
from wayfarer.operators.quality import Check, QueryCheck, monthly_volume_checks, table_query_checks
from wayfarer.operators.staging import stage_extracts, stage_month
from wayfarer.period import Period
from wayfarer.plans import arrivals, audits, climate, lines, reports
from wayfarer.schemas import CODE_TABLES
from wayfarer.sinks.catalog import Warehouse, create_namespaces, write_report
from wayfarer.sources import RawTables
from wayfarer.workspace import save_for_run

DEFAULT_PERIOD = Period(2016, 1)


def _tables(spark: SparkSession, data_dir: str) -> RawTables:
    return RawTables.load(spark, data_dir)


def _facts(t: RawTables) -> DataFrame:
    return stage_extracts(t.extracts).facts()


def _lines(t: RawTables) -> DataFrame:
    return stage_extracts(t.extracts).passing_lines()


# Monthly reports over one staged month. Staging validates the month first and raises
# when it fails, as the monthly cycle does. The four reports of the cycle are written as
# tables of ``wh``, replacing earlier ones; without it, of namespaces made for the run.


def _written_report(report: DataFrame, period: Period, name: str, wh: Warehouse | None) -> DataFrame:
    spark = report.sparkSession
    target = wh or Warehouse.fresh(spark, "reports")
    create_namespaces(spark, target)
    return spark.table(write_report(report, target, period, name))


def demographics_by_channel(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, wh: Warehouse | None = None
) -> DataFrame:
    """Mean age by entry channel and gender for one staged month."""
    t = _tables(spark, data_dir)
    report = reports.demographics_by_channel(stage_month(t.extracts, period), t.channels, period)
    return _written_report(report, period, "demographics_by_channel", wh)


def length_of_stay_by_residence(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, wh: Warehouse | None = None
) -> DataFrame:
    """Mean stay in whole days by country of residence for one staged month."""
    t = _tables(spark, data_dir)
    report = reports.length_of_stay(stage_month(t.extracts, period), t.countries, period)
    return _written_report(report, period, "length_of_stay", wh)


def length_of_stay_exact_mean(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Exact (fractional) mean stay by country of residence for one staged month."""
    t = _tables(spark, data_dir)
    return reports.length_of_stay(stage_month(t.extracts, period), t.countries, period, exact=True)


def state_trip_reasons(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, wh: Warehouse | None = None
) -> DataFrame:
    """Arrivals by destination state and trip reason for one staged month."""
    t = _tables(spark, data_dir)
    report = reports.state_trip_reasons(stage_month(t.extracts, period), t.states, t.reasons, period)
    return _written_report(report, period, "state_trip_reasons", wh)


def visitors_and_home_climate(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, wh: Warehouse | None = None
) -> DataFrame:
    """Visitors per residence country beside its temperature mean and deviation, for one month."""
    t = _tables(spark, data_dir)
    summary = reports.temp_summary(t.temperatures)
    report = reports.visitors_and_home_climate(stage_month(t.extracts, period), t.countries, summary, period)
    return _written_report(report, period, "freqs_and_mean_temps", wh)


def report_from_template(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    name: str = "open_stays_by_channel",
    template: str = reports.OPEN_STAYS_BY_CHANNEL_TEMPLATE,
    wh: Warehouse | None = None,
) -> DataFrame:
    """Runs a report written in SQL for one staged month and writes it as ``{mon}{yyyy}_{name}``.

    The template reads the month as ``us_entries`` beside the code tables, and takes
    ``:year`` and ``:month``.
    """
    t = _tables(spark, data_dir)
    views = {CODE_TABLES[kind][0]: codes for kind, codes in t.code_tables().items()}
    views["us_entries"] = stage_month(t.extracts, period)
    return _written_report(reports.run_report_sql(spark, template, period, views), period, name, wh)


def state_trip_reason_matrix(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """One row per destination state with a column per trip reason, for one month."""
    t = _tables(spark, data_dir)
    return arrivals.state_trip_reason_matrix(stage_month(t.extracts, period), t.states, period)


def preview_entries(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, n: int = 5) -> DataFrame:
    """The first n staged admissions of one month by admission number."""
    t = _tables(spark, data_dir)
    return arrivals.preview_entries(stage_month(t.extracts, period), n)


def legacy_text_codes(spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """One month's codes in their legacy text form, with a round-trip check."""
    t = _tables(spark, data_dir)
    return arrivals.legacy_text_codes(stage_month(t.extracts, period))


# Reports over every loaded month at once.


def demographics_by_channel_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age by channel and gender for every loaded month."""
    t = _tables(spark, data_dir)
    return reports.demographics_by_channel(_facts(t), t.channels, None)


def length_of_stay_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated mean stay by residence for every loaded month."""
    t = _tables(spark, data_dir)
    return reports.length_of_stay(_facts(t), t.countries, None)


def state_trip_reasons_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals by state and trip reason for every loaded month."""
    t = _tables(spark, data_dir)
    return reports.state_trip_reasons(_facts(t), t.states, t.reasons, None)


def visitors_and_home_climate_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors beside home-country temperature statistics for every loaded month."""
    t = _tables(spark, data_dir)
    return reports.visitors_and_home_climate(_facts(t), t.countries, reports.temp_summary(t.temperatures), None)


def report_changes_after_late_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and report, rows that late deliveries add or remove."""
    t = _tables(spark, data_dir)
    return reports.report_changes_after_late_batches(
        t.extracts, t.countries, t.channels, t.states, t.reasons, t.temperatures
    )


def temperature_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature mean and population deviation per country, without writing it."""
    return reports.temp_summary(_tables(spark, data_dir).temperatures)


# Analyses of the fact table.


def arrivals_by_citizenship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per month and citizenship code."""
    t = _tables(spark, data_dir)
    return arrivals.arrivals_by_citizenship(_facts(t), t.countries)


def citizenship_residence_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of admissions per residence whose citizenship differs."""
    t = _tables(spark, data_dir)
    return arrivals.citizenship_residence_mismatch(_facts(t), t.countries)


def monthly_arrivals_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per month and channel with the channel's share of the month."""
    t = _tables(spark, data_dir)
    return arrivals.monthly_arrivals_by_channel(_facts(t), t.channels)


def daily_arrivals_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per arrival date and channel."""
    return arrivals.daily_arrivals_by_channel(_facts(_tables(spark, data_dir)))


def top_residence_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten residence codes with most admissions in each month."""
    t = _tables(spark, data_dir)
    return arrivals.top_residence_countries(_facts(t), t.countries)


def residence_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly admissions per residence beside the previous calendar month's."""
    return arrivals.residence_month_over_month(_facts(_tables(spark, data_dir)))


def cumulative_arrivals_by_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date admissions per residence at the end of each month."""
    return arrivals.cumulative_arrivals_by_residence(_facts(_tables(spark, data_dir)))


def weekday_arrival_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per channel and weekday with each weekday's share."""
    t = _tables(spark, data_dir)
    return arrivals.weekday_arrival_pattern(_facts(t), t.channels)


def visitors_climate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, correlation of visitor counts with home-country mean temperature."""
    t = _tables(spark, data_dir)
    return arrivals.visitors_climate_correlation(_facts(t), t.countries, reports.temp_summary(t.temperatures))


def climate_effect_on_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trip reason, how home temperature moves visitor numbers, apart from country size and season."""
    t = _tables(spark, data_dir)
    return climate.climate_effect_on_arrivals(_facts(t), t.countries, t.temperatures)


def arrival_month_home_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per residence and month beside the home country's normal for that month."""
    t = _tables(spark, data_dir)
    normals = climate.monthly_climate_normals(t.temperatures)
    return arrivals.arrival_month_home_climate(_facts(t), t.countries, normals)


def unmatched_residence_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residence and citizenship codes missing from the country table."""
    t = _tables(spark, data_dir)
    return arrivals.unmatched_residence_codes(_facts(t), t.countries)


def countries_without_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled residence countries whose label finds no temperature summary."""
    t = _tables(spark, data_dir)
    return arrivals.countries_without_climate(_facts(t), t.countries, reports.temp_summary(t.temperatures))


def unknown_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination state texts matching no code, flagged when a trim and upper-case would match."""
    t = _tables(spark, data_dir)
    return arrivals.unknown_state_codes(_facts(t), t.states)


def channel_gender_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions and mean age by month, channel and gender with subtotals."""
    return arrivals.channel_gender_rollup(_facts(_tables(spark, data_dir)))


def repeat_admissions_across_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admission numbers loaded in more than one month."""
    return arrivals.repeat_admissions_across_months(_facts(_tables(spark, data_dir)))


def top_destinations_by_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each residence's three most frequent destination states."""
    t = _tables(spark, data_dir)
    return arrivals.top_destinations_by_residence(_facts(t), t.states)


def gender_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions by gender per destination state."""
    t = _tables(spark, data_dir)
    return arrivals.gender_mix_by_state(_facts(t), t.states)


def stratified_sample_entries(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable hash-based sample of fact rows."""
    return arrivals.stratified_sample_entries(_facts(_tables(spark, data_dir)), fraction, seed)


def stay_distribution_by_trip_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of stay bands per trip reason."""
    t = _tables(spark, data_dir)
    return arrivals.stay_distribution_by_trip_reason(_facts(t), t.reasons)


def median_stay_by_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and mean stay per residence."""
    t = _tables(spark, data_dir)
    return arrivals.median_stay_by_residence(_facts(t), t.countries)


def approx_stay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile stays per month and trip reason."""
    return arrivals.approx_stay_quantiles(_facts(_tables(spark, data_dir)))


def approx_distinct_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct admission numbers per residence beside the row count."""
    return arrivals.approx_distinct_admissions(_facts(_tables(spark, data_dir)))


def age_band_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly admissions by age band and gender."""
    return arrivals.age_band_by_gender(_facts(_tables(spark, data_dir)))


def open_stays_by_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and residence, admissions with no departure on file."""
    t = _tables(spark, data_dir)
    return arrivals.open_stays_by_residence(_facts(t), t.countries)


def decode_fact_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row with labels for its coded columns."""
    t = _tables(spark, data_dir)
    return decode_entries(_facts(t), t.countries, t.channels, t.states, t.reasons)


def travellers_present_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travellers in each destination state on every day."""
    t = _tables(spark, data_dir)
    return arrivals.travellers_present_by_day(_facts(t), t.states)


def stay_survival_by_trip_reason(spark: SparkSession, data_dir: str, as_of: str = "2016-12-31") -> DataFrame:
    """Share of travellers still in the country after each number of days."""
    t = _tables(spark, data_dir)
    return arrivals.stay_survival_by_trip_reason(_facts(t), t.reasons, as_of)


# Analyses of kept lines (raw columns of passing extracts).


def arrivals_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admissions per arrival month and port, with the port label."""
    t = _tables(spark, data_dir)
    return lines.arrivals_by_port(_lines(t), t.ports)


def rolling_7day_arrivals_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily admissions per port and their seven-day total."""
    return lines.rolling_7day_arrivals_by_port(_lines(_tables(spark, data_dir)))


def busiest_ports_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest ports on each arrival date."""
    t = _tables(spark, data_dir)
    return lines.busiest_ports_per_day(_lines(t), t.ports)


def flight_load_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights, air admissions and admissions per flight by airline and month."""
    return lines.flight_load_by_airline(_lines(_tables(spark, data_dir)))


def approx_age_quantiles_by_visa_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate age quartiles per class of admission."""
    return lines.approx_age_quantiles_by_visa_type(_lines(_tables(spark, data_dir)))


def overstays_by_visa_type(spark: SparkSession, data_dir: str, as_of: str = "2016-12-31") -> DataFrame:
    """Departures after the admitted-until date and open overstays per class of admission."""
    return lines.overstays_by_visa_type(_lines(_tables(spark, data_dir)), as_of)


def port_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly admissions per port beside the previous calendar month's."""
    return lines.port_month_over_month(_lines(_tables(spark, data_dir)))


def unknown_port_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port texts matching no port code, flagged when a trim and upper-case would match."""
    t = _tables(spark, data_dir)
    return lines.unknown_port_codes(_lines(t), t.ports)


def visa_type_mix_by_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each class of admission within each residence."""
    return lines.visa_type_mix_by_residence(_lines(_tables(spark, data_dir)))


def stay_by_port_and_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median stay per port of entry and entry channel."""
    t = _tables(spark, data_dir)
    return lines.stay_by_port_and_channel(_lines(t), t.ports, t.channels)


# Audits of raw extracts and code tables.


def extract_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each extract name with its period and short labels."""
    return audits.extract_periods(_tables(spark, data_dir).extracts)


def validate_extract_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract, the staging period and key checks and whether it passes."""
    return audits.validate_extract_periods(_tables(spark, data_dir).extracts)


def audit_admission_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract, placeholder, missing, re-sent and repeated admission numbers."""
    return audits.audit_admission_keys(_tables(spark, data_dir).extracts)


def quarantine_invalid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes rejected lines with their reason and the accepted lines; returns the quarantine."""
    from wayfarer.plans.pipeline import quarantine_and_accept
    from wayfarer.workspace import new_work_dir

    wh = Warehouse.fresh(spark, "quarantine")
    return quarantine_and_accept(spark, _tables(spark, data_dir).extracts, wh, new_work_dir(spark, "accepted"))


def late_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract, what deliveries after the main one add."""
    return audits.late_delivery_summary(_tables(spark, data_dir).extracts)


def age_birth_year_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract, kept lines whose age disagrees with the birth year."""
    return audits.age_birth_year_consistency(_tables(spark, data_dir).extracts)


def filing_delay_by_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract, days from arrival to filing of kept lines."""
    return audits.filing_delay_by_extract(_tables(spark, data_dir).extracts)


def profile_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract and raw column: missing and distinct values, ranges and text lengths."""
    return audits.profile_extracts(_tables(spark, data_dir).extracts)


def repeated_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per extract and column, how often lines dropped for a repeated key disagree with the one kept."""
    return audits.repeated_key_conflicts(_tables(spark, data_dir).extracts)


def shared_country_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country labels carried by more than one code."""
    return audits.shared_country_labels(_tables(spark, data_dir).countries)


# Temperature history.


def monthly_climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per country and calendar month."""
    return climate.monthly_climate_normals(_tables(spark, data_dir).temperatures)


def temperature_decade_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per country and decade with the change from the previous one."""
    return climate.temperature_decade_trend(_tables(spark, data_dir).temperatures)


def temperature_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: cities, lines, missing measurements, repeats and date range."""
    return climate.temperature_coverage_audit(_tables(spark, data_dir).temperatures)


def country_name_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature country names that differ only by case."""
    return climate.country_name_case_variants(_tables(spark, data_dir).temperatures)


def recover_home_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """A climate country for each country label that the climate report drops."""
    t = _tables(spark, data_dir)
    return climate.recover_home_climate(_facts(t), t.countries, t.temperatures)


def country_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries grouped into climate types by their monthly normals."""
    return climate.country_climate_clusters(_tables(spark, data_dir).temperatures)


# Jobs that write. Given a warehouse, a job fills that one's tables, which later jobs and
# sessions of the same catalog find and replace. Without one, it uses namespaces made for
# the run, under the session's shared work folder.


def _all_2016_then_january() -> list[Period]:
    return [Period(2016, m) for m in range(1, 13)] + [Period(2016, 1)]


def stage_monthly_entries(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, staging_dir: str | None = None
) -> DataFrame:
    """Validates one month, then writes it as Parquet and returns it.

    Under ``staging_dir`` each month has one place, where a new copy replaces the earlier
    one; without it, the run uses a new folder. A failing month writes nothing.
    """
    from wayfarer.sinks.files import write_staged_entries
    from wayfarer.sources.text import read_staged_entries
    from wayfarer.workspace import new_work_dir

    t = _tables(spark, data_dir)
    facts = stage_month(t.extracts, period)
    path = write_staged_entries(facts, staging_dir or new_work_dir(spark, "staged"), period)
    return read_staged_entries(spark, path)


def load_monthly_entries(
    spark: SparkSession, data_dir: str, periods: list[Period] | None = None, wh: Warehouse | None = None
) -> DataFrame:
    """Loads a list of months into the partitioned fact table and returns it."""
    from wayfarer.plans.pipeline import load_months
    from wayfarer.sinks.catalog import prepare, read_facts

    t = _tables(spark, data_dir)
    wh = wh or Warehouse.fresh(spark, "load")
    prepare(spark, wh)
    load_months(spark, t.extracts, periods or _all_2016_then_january(), wh)
    return read_facts(spark, wh)


def load_code_tables(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Loads the five code tables and returns their rows as text."""
    from wayfarer.sinks.catalog import load_code_tables as load, prepare

    t = _tables(spark, data_dir)
    wh = wh or Warehouse.fresh(spark, "codes")
    prepare(spark, wh)
    load(spark, wh, t.code_tables())
    parts = []
    for kind, (_, label, _) in CODE_TABLES.items():
        df = spark.table(wh.code_table(kind))
        parts.append(
            df.select(F.lit(kind).alias("code_table"), F.col("code").cast("string").alias("code"), F.col(label).alias("label"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_temperature_history(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Loads the temperature history laid out by country and returns it."""
    from wayfarer.sinks.catalog import load_temperatures, prepare

    wh = wh or Warehouse.fresh(spark, "temps")
    prepare(spark, wh)
    load_temperatures(spark, wh, _tables(spark, data_dir).temperatures)
    return spark.table(wh.temperature_table)


def temperature_summary(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Loads the history, writes the per-country summary and returns it."""
    from wayfarer.plans.pipeline import write_temperature_summary
    from wayfarer.sinks.catalog import load_temperatures, prepare

    wh = wh or Warehouse.fresh(spark, "summary")
    prepare(spark, wh)
    load_temperatures(spark, wh, _tables(spark, data_dir).temperatures)
    return write_temperature_summary(spark, wh)


def load_every_extract(spark: SparkSession, data_dir: str, wh: Warehouse) -> None:
    """Loads the months of all extracts that pass, each replacing its own month."""
    from wayfarer.plans.pipeline import stage_pass
    from wayfarer.sinks.catalog import load_entries, prepare

    prepare(spark, wh)
    outcome = stage_pass(_tables(spark, data_dir).extracts)
    if outcome.passed:
        load_entries(spark, outcome.facts_of(outcome.passed), wh)


def _loaded_warehouse(spark: SparkSession, data_dir: str, name: str, wh: Warehouse | None = None) -> Warehouse:
    """The warehouse with all eight base tables loaded."""
    target = wh or Warehouse.fresh(spark, name)
    load_code_tables(spark, data_dir, target)
    temperature_summary(spark, data_dir, target)
    load_every_extract(spark, data_dir, target)
    return target


def build_lasting_warehouse(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Fills a warehouse by one job after another; returns its tables and their row counts."""
    from wayfarer.plans.pipeline import warehouse_tables, write_reports_for_months
    from wayfarer.sinks.catalog import loaded_months

    target = _loaded_warehouse(spark, data_dir, "lasting", wh)
    write_reports_for_months(spark, target, loaded_months(spark, target))
    return warehouse_tables(spark, target)


def run_custom_report(
    spark: SparkSession,
    data_dir: str,
    name: str = "reasons_by_channel",
    template: str = reports.REASONS_BY_CHANNEL_TEMPLATE,
    wh: Warehouse | None = None,
) -> DataFrame:
    """Runs a report written in SQL for every loaded month; returns the rows of all its tables."""
    from wayfarer.plans.pipeline import write_custom_reports

    target = wh or Warehouse.fresh(spark, "custom_report")
    load_code_tables(spark, data_dir, target)
    load_every_extract(spark, data_dir, target)
    return write_custom_reports(spark, target, name, template)


def gated_monthly_reports(
    spark: SparkSession, data_dir: str, checks: list[Check] | None = None, wh: Warehouse | None = None
) -> DataFrame:
    """Loads every month, then writes the reports of those that pass all checks."""
    from wayfarer.plans.pipeline import publish_checked_months

    wanted = monthly_volume_checks() if checks is None else checks
    return publish_checked_months(spark, _loaded_warehouse(spark, data_dir, "gated", wh), wanted)


def run_dependent_reports(
    spark: SparkSession, data_dir: str, queries: dict[str, str] | None = None, wh: Warehouse | None = None
) -> DataFrame:
    """Loads every month, then runs reports that read one another in the order they need."""
    from wayfarer.plans.dependent_reports import EXAMPLE_REPORTS, run_reports

    target = wh or Warehouse.fresh(spark, "dependent")
    load_every_extract(spark, data_dir, target)
    return run_reports(spark, EXAMPLE_REPORTS if queries is None else queries, {"us_entries": spark.table(target.fact_table)}, target)


def load_complete_deliveries(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Loads months from the deliveries that are complete by the manifest; returns what became of each delivery."""
    from wayfarer.plans import deliveries
    from wayfarer.sources.tables import read_table

    manifest = read_table(spark, data_dir, "delivery_manifest")
    target = wh or Warehouse.fresh(spark, "deliveries")
    return deliveries.load_complete_deliveries(spark, _tables(spark, data_dir).extracts, manifest, target)


def rescue_failed_months(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Loads every line into the month it arrived in and reports all months; returns the fact table."""
    from wayfarer.plans.pipeline import write_reports_for_months
    from wayfarer.plans.rescue import load_by_arrival
    from wayfarer.sinks.catalog import loaded_months, read_facts

    target = wh or Warehouse.fresh(spark, "rescue")
    load_code_tables(spark, data_dir, target)
    temperature_summary(spark, data_dir, target)
    load_by_arrival(spark, _tables(spark, data_dir).extracts, target)
    write_reports_for_months(spark, target, loaded_months(spark, target))
    return read_facts(spark, target)


def order_fact_table(spark: SparkSession, data_dir: str, files_per_month: int = 16, wh: Warehouse | None = None) -> DataFrame:
    """Loads every month, orders the fact table's files, and returns the share of files that filters read before and after."""
    from wayfarer.sinks.layout import files_read, write_ordered

    target = wh or Warehouse.fresh(spark, "ordered")
    load_every_extract(spark, data_dir, target)
    before = save_for_run(files_read(spark.table(target.fact_table)), "files-read")
    write_ordered(spark, target, files_per_month)
    after = files_read(spark.table(target.fact_table)).withColumnsRenamed({"files": "files_after", "share_read": "share_read_after"})
    return before.join(after, "column_name")


def publish_public_use_file(spark: SparkSession, data_dir: str, k: int = 10, path: str | None = None) -> DataFrame:
    """Writes admissions for outside researchers to ``path``, each in a group of at least ``k``; returns them."""
    from wayfarer.plans.public_file import public_rows
    from wayfarer.workspace import new_work_dir

    target = path or new_work_dir(spark, "public-file")
    public_rows(_facts(_tables(spark, data_dir)), k).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def match_misspelt_countries(names: DataFrame, countries: DataFrame) -> DataFrame:
    """The country labels nearest to each ``name``, within two edits, so that a typing error drops no country."""
    from wayfarer.operators.names import compared_form, nearest_names

    found = nearest_names(names.select(compared_form("name").alias("name")), countries.select(compared_form("country_name").alias("known_name")))
    return found.select(F.col("name").alias("misspelt_name"), F.col("known_name").alias("country_name"), "distance")


def publish_warehouse_versions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publishes facts and reports as one version after each delivery; returns the state report of every version.

    Versions under ``root`` last, and a later run adds only those of new deliveries.
    """
    from wayfarer.plans.releases import publish_deliveries
    from wayfarer.sinks.versions import VersionStore
    from wayfarer.workspace import new_work_dir

    store = VersionStore(spark, root or new_work_dir(spark, "versions"))
    publish_deliveries(_tables(spark, data_dir), store)
    found = store.read_all("state_trip_reasons")
    month = [F.col(f"arrival_{x}").cast("int").alias(f"period_{x}") for x in ("year", "month")]
    return found.select("published_at", *month, "state_name", "trip_reason", "count")


def ingest_new_extracts(
    spark: SparkSession, data_dir: str, wh: Warehouse | None = None, checkpoint_dir: str | None = None
) -> DataFrame:
    """Loads new deliveries into the fact table one by one; returns the table.

    With a lasting warehouse and checkpoint, each run loads what was delivered since the last.
    """
    from wayfarer.schemas import ARRIVAL_EXTRACT_SCHEMA
    from wayfarer.sinks.catalog import read_facts
    from wayfarer.streaming.ingest import run_ingest
    from wayfarer.workspace import new_work_dir

    target = wh or Warehouse.fresh(spark, "ingest")
    checkpoint = checkpoint_dir or new_work_dir(spark, "ingest")
    run_ingest(spark, f"{data_dir}/arrival_extracts.parquet", checkpoint, target, ARRIVAL_EXTRACT_SCHEMA)
    return read_facts(spark, target)


def streaming_arrival_counts(
    spark: SparkSession, data_dir: str, wh: Warehouse | None = None, checkpoint_dir: str | None = None
) -> DataFrame:
    """Brings the running counts of admissions by month and channel up to date; returns them."""
    from wayfarer.schemas import ARRIVAL_EXTRACT_SCHEMA
    from wayfarer.streaming.ingest import arrival_counts, start_arrival_counts
    from wayfarer.workspace import new_work_dir

    target = wh or Warehouse.fresh(spark, "counts")
    checkpoint = checkpoint_dir or new_work_dir(spark, "counts")
    extracts = f"{data_dir}/arrival_extracts.parquet"
    start_arrival_counts(spark, extracts, checkpoint, target, ARRIVAL_EXTRACT_SCHEMA).awaitTermination()
    return arrival_counts(spark, target)


def fact_change_feed(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Appends what new deliveries change in the fact table to the feed under ``root``; returns the whole feed.

    Copies of the fact table elsewhere follow it by these inserts, updates and deletes.
    """
    from wayfarer.streaming.changes import ChangeFeed, follow_deliveries
    from wayfarer.workspace import new_work_dir

    feed = ChangeFeed(spark, root or new_work_dir(spark, "change-feed"))
    follow_deliveries(spark, f"{data_dir}/arrival_extracts.parquet", feed)
    return feed.changes()


def erase_admissions(spark: SparkSession, wh: Warehouse, admissions: DataFrame, staging_dir: str | None = None) -> DataFrame:
    """Erases admission numbers from a warehouse and keeps them out of later loads; returns each month's erased rows."""
    from wayfarer.plans import erasure

    return erasure.erase_admissions(spark, wh, admissions, staging_dir)


def reports_from_loaded_tables(spark: SparkSession, wh: Warehouse, periods: list[Period] | None = None) -> DataFrame:
    """Writes the reports of loaded months from a warehouse's tables; no raw extract is read."""
    from wayfarer.plans.pipeline import report_loaded_months

    return report_loaded_months(spark, wh, periods)


def check_tables_by_query(
    spark: SparkSession, data_dir: str, checks: list[QueryCheck] | None = None, wh: Warehouse | None = None
) -> DataFrame:
    """Loads every table, judges what the check queries return, and writes the reports if all pass."""
    from wayfarer.plans.pipeline import publish_if_checked

    target = _loaded_warehouse(spark, data_dir, "queried", wh)
    return publish_if_checked(spark, target, table_query_checks(list(target.base_tables())) if checks is None else checks)


def detect_column_drift(spark: SparkSession, data_dir: str, limit: float = 0.1, wh: Warehouse | None = None) -> DataFrame:
    """Loads every month, compares its columns with the month before, and reports the months without a shifted one."""
    from wayfarer.plans.pipeline import publish_steady_months

    return publish_steady_months(spark, _loaded_warehouse(spark, data_dir, "drift", wh), limit)


def report_any_span(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Loads every month, keeps its summaries, and reports every span of months from them."""
    from wayfarer.plans.spans import report_spans, summarise_months

    target = wh or Warehouse.fresh(spark, "spans")
    load_every_extract(spark, data_dir, target)
    return report_spans(summarise_months(spark, target))


def run_quality_checks(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Loads every table and checks that each is non-empty; raises on failure."""
    from wayfarer.plans.pipeline import quality_gate

    wh = _loaded_warehouse(spark, data_dir, "checks", wh)
    return quality_gate(spark, wh).select("table_name", F.col("observed").cast("bigint").alias("row_count"), "passed")


def custom_quality_checks(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Runs a configured list of checks on the loaded facts and country codes."""
    from wayfarer.operators.quality import fact_table_checks, residence_code_view, run_checks
    from wayfarer.plans.pipeline import stage_pass
    from wayfarer.sinks.catalog import load_code_tables as load, load_entries, prepare, read_facts

    t = _tables(spark, data_dir)
    wh = wh or Warehouse.fresh(spark, "custom")
    prepare(spark, wh)
    outcome = stage_pass(t.extracts)
    if outcome.passed:
        load_entries(spark, outcome.facts_of(outcome.passed), wh)
    load(spark, wh, {"country": t.countries})
    facts = read_facts(spark, wh)
    countries = spark.table(wh.code_table("country"))
    tables = {
        "us_entries": facts,
        "country_codes": countries,
        "residence_codes": residence_code_view(facts, countries),
    }
    results = run_checks(spark, tables, fact_table_checks(), raise_on_failure=False)
    return results.select("check_name", F.col("observed").cast("bigint").alias("observed"), "passed")


def run_monthly_cycle(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD, wh: Warehouse | None = None
) -> DataFrame:
    """Runs the whole monthly cycle on a fresh catalog; returns the tables' row counts."""
    from wayfarer.plans.pipeline import run_month

    wh = wh or Warehouse.fresh(spark, "cycle")
    counts = run_month(spark, _tables(spark, data_dir), period, wh)
    rows = [(name.split(".", 1)[1], int(n)) for name, n in counts.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def backfill_year(spark: SparkSession, data_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Runs the cycle for every extract in one pass; returns each extract's outcome."""
    from wayfarer.plans.pipeline import backfill

    wh = wh or Warehouse.fresh(spark, "backfill")
    rows = backfill(spark, _tables(spark, data_dir), wh)
    schema = (
        "extract_file string, period_year int, period_month int, status string, fact_rows bigint, reports_written int"
    )
    return spark.createDataFrame(
        [(r.extract_file, r.period_year, r.period_month, r.status, r.fact_rows, r.reports_written) for r in rows],
        schema,
    )


def code_table_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the code tables as semicolon-separated text and reads them back."""
    from wayfarer.sinks.files import write_dimension_csv
    from wayfarer.sources.text import read_dimension_csv
    from wayfarer.workspace import new_work_dir

    t = _tables(spark, data_dir)
    root = new_work_dir(spark, "code_text")
    parts = []
    for kind, df in t.code_tables().items():
        label = CODE_TABLES[kind][1]
        path = write_dimension_csv(df, f"{root}/{kind}", "code", label)
        back = read_dimension_csv(spark, path)
        parts.append(back.select(F.lit(kind).alias("code_table"), "code", "label"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def temperature_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the temperature history as CSV, reads it typed and stores it as Parquet."""
    from wayfarer.sinks.files import write_parquet, write_temperatures_csv
    from wayfarer.sources.text import read_temperatures_csv
    from wayfarer.workspace import new_work_dir

    root = new_work_dir(spark, "temperature_text")
    text = write_temperatures_csv(_tables(spark, data_dir).temperatures, f"{root}/csv")
    typed = write_parquet(read_temperatures_csv(spark, text), f"{root}/parquet")
    return spark.read.parquet(typed)


# Models. Each reads its facts several times, so they are staged and written once.


def departure_missing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a missing departure for October-December admissions."""
    from wayfarer.plans import models

    return models.departure_missing_model(save_for_run(_facts(_tables(spark, data_dir)), "facts"))


def stay_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted stay for October-December admissions."""
    from wayfarer.plans import models

    return models.stay_length_model(save_for_run(_facts(_tables(spark, data_dir)), "facts"))


def arrival_forecast_by_residence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's admissions per residence from the monthly trend."""
    from wayfarer.plans import models

    return models.arrival_forecast_by_residence(save_for_run(_facts(_tables(spark, data_dir)), "facts"))
