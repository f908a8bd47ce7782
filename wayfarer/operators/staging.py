"""Staging: raw extract lines to validated admission facts.

Rules, in order:

1. NaN in any numeric column counts as NULL.
2. Lines whose admission number is the placeholder 0 are dropped. They are the hot key of
   the raw data, so they go before any shuffle on the key.
3. Per extract and admission number, the line with the smallest ``cicid`` is kept (the
   first in file order; equal ``cicid`` means a re-sent identical line). A NULL admission
   number is one group, like any other value.
4. Each extract is validated on its own against the period in its file name: it must keep
   at least one line, every kept line must hold that year and month, every arrival day
   must fall inside it, and no kept admission number may be NULL (or too large for a
   bigint). An extract that fails contributes no facts.
5. Kept lines of passing extracts become facts: age below 0 is NULL, gender outside
   M/F/X/U is NULL, codes become integers (NULL when out of range), dates split into
   parts, and the stay is the day difference. A missing departure gives -9999 in its
   parts and in the stay.

As a lazy plan, staging shuffles the lines once on (extract_file, admnum) for the
keep-first step; the per-extract checks come from a narrow hash aggregation on the same
key, and the passing extracts are broadcast into a semi-join. Loads write the kept lines
once and read them back for both purposes (see ``plans.pipeline``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.functions.cleaning import (
    fill_sentinel,
    nan_to_null_columns,
    null_invalid_age,
    null_invalid_gender,
)
from wayfarer.functions.codes import to_int_code
from wayfarer.functions.dates import sas_to_date, stay_days
from wayfarer.period import Period
from wayfarer.schemas import FACT_COLUMNS, RAW_DOUBLE_COLUMNS
from wayfarer.sources.extracts import read_monthly_extract, with_extract_period


class StagingError(RuntimeError):
    """Raised when an extract fails validation; nothing is returned or written for it."""

    def __init__(self, message: str, checks: list[dict] | None = None):
        super().__init__(message)
        self.checks = checks or []


# Columns of a kept line that facts and extract checks read; projecting to them before a
# kept-lines write lets Catalyst prune every other raw column from the scan.
STAGED_LINE_COLUMNS = [
    "extract_file",
    "admnum",
    "i94yr",
    "i94mon",
    "i94bir",
    "gender",
    "i94visa",
    "i94cit",
    "i94res",
    "i94addr",
    "i94mode",
    "arrival_date",
    "departure_date",
]


def _outside_period(year: Column, month: Column, py: Column, pm: Column) -> Column:
    """True when the year or month is missing or differs from the declared period (or the
    declared period is unknown because the file name does not parse)."""
    return year.isNull() | month.isNull() | py.isNull() | pm.isNull() | (year != py) | (month != pm)


def _arrival_outside(arrival: Column, py: Column, pm: Column) -> Column:
    """True when the arrival day is missing or outside the declared month."""
    return arrival.isNull() | py.isNull() | pm.isNull() | (F.year(arrival) != py) | (F.month(arrival) != pm)


def prepare_lines(extracts: DataFrame) -> DataFrame:
    """NaN to NULL on every numeric column, and arrival and departure dates."""
    df = nan_to_null_columns(extracts, RAW_DOUBLE_COLUMNS)
    return df.withColumns(
        {"arrival_date": sas_to_date(F.col("arrdate")), "departure_date": sas_to_date(F.col("depdate"))}
    )


def with_period_flags(lines: DataFrame) -> DataFrame:
    """Adds the declared period (from the file name) and the two per-line period flags.

    Only line-level audits need these; staging checks compare periods after aggregating.
    """
    df = with_extract_period(lines)
    py, pm, arrival = F.col("period_year"), F.col("period_month"), F.col("arrival_date")
    return df.withColumns(
        {
            "wrong_period": _outside_period(F.col("i94yr"), F.col("i94mon"), py, pm),
            "arrival_outside": _arrival_outside(arrival, py, pm),
        }
    )


def drop_zero_keys(df: DataFrame, key: str = "admnum") -> DataFrame:
    """Drops placeholder key 0; a NULL key survives so that validation can reject it."""
    return df.filter(~F.col(key).eqNullSafe(0))


def keep_first(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """Keeps the first row per key in the given order.

    ``row_number() == 1`` lets Catalyst insert a partial per-key limit before the
    shuffle, so a key repeated many times is cut to one row per input partition
    before it is moved.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_keep_rank", F.row_number().over(w)).filter(F.col("_keep_rank") == 1).drop("_keep_rank")


def kept_lines(extracts: DataFrame, prepared: DataFrame | None = None) -> DataFrame:
    """One line per extract and admission number, zero keys removed, NaN as NULL.

    ``prepared`` may pass ``drop_zero_keys(prepare_lines(extracts))`` built once for
    several uses.

    Lines are shuffled by key before they are sorted, so a task sorts its share of the
    keys and not a whole part of the input. A missing key can have very many lines; these
    are cut to one for each part of the input before they move.

    A key's share is chosen by extract and a hash of the key, so that a task has lines of
    few extracts and can write them by extract as they are.
    """
    lines = prepared if prepared is not None else drop_zero_keys(prepare_lines(extracts))
    keys, order = ["extract_file", "admnum"], [F.col("cicid").asc_nulls_last()]
    shares = max(1, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4)
    shared = lines.filter("admnum IS NOT NULL").withColumn("_share", F.pmod(F.hash("admnum"), F.lit(shares)))
    first = keep_first(shared.repartition("extract_file", "_share"), ["extract_file", "_share", "admnum"], order).drop("_share")
    return first.unionByName(keep_first(lines.filter("admnum IS NULL"), keys, order))


def _summarise_checks(per_line: DataFrame, with_distinct: bool) -> DataFrame:
    """Per-extract checks from kept lines (extract_file, admnum, i94yr, i94mon, arrival_date).

    Kept lines are first counted per extract and distinct (year, month, arrival month,
    missing key) combination: a handful of rows per extract, combined map-side. Only
    those rows are compared with the period parsed from the file name, so the name is
    parsed a few times per extract instead of once per line.
    """
    arrival = F.col("arrival_date")
    cells = with_extract_period(
        per_line.groupBy(
            "extract_file",
            "i94yr",
            "i94mon",
            F.year(arrival).alias("_arrival_year"),
            F.month(arrival).alias("_arrival_month"),
            # A key that is missing or does not fit a bigint cannot identify an admission.
            F.col("admnum").try_cast("long").isNull().alias("_null_key"),
        ).agg(F.count(F.lit(1)).alias("_n"))
    )
    py, pm, n = F.col("period_year"), F.col("period_month"), F.col("_n")
    wrong = _outside_period(F.col("i94yr"), F.col("i94mon"), py, pm)
    outside = F.col("_arrival_year").isNull() | py.isNull() | pm.isNull() | (F.col("_arrival_year") != py) | (
        F.col("_arrival_month") != pm
    )
    metrics = [
        F.sum(n).alias("kept_lines"),
        F.sum(F.when(wrong, n).otherwise(0)).alias("wrong_period_lines"),
        F.sum(F.when(outside, n).otherwise(0)).alias("arrivals_outside"),
        F.sum(F.when(F.col("_null_key"), n).otherwise(0)).alias("null_keys"),
    ]
    if with_distinct:
        metrics += [
            F.count_distinct("i94yr").alias("distinct_years"),
            F.count_distinct("i94mon").alias("distinct_months"),
        ]
    checks = cells.groupBy("extract_file", "period_year", "period_month").agg(*metrics)
    checks = checks.withColumns({c: F.col(c).cast("long") for c in ["kept_lines", "wrong_period_lines", "arrivals_outside", "null_keys"]})
    passed = (
        F.col("period_year").isNotNull()
        & F.col("period_month").isNotNull()
        & (F.col("kept_lines") > 0)
        & (F.col("wrong_period_lines") == 0)
        & (F.col("arrivals_outside") == 0)
        & (F.col("null_keys") == 0)
    )
    return checks.withColumn("passed", passed)


def extract_checks(lines: DataFrame, with_distinct: bool = False) -> DataFrame:
    """One row per extract file with the staging checks and a ``passed`` flag.

    ``lines`` are kept lines (one per extract and key), for example read back from a
    staged copy. An extract whose name does not parse never passes.
    """
    return _summarise_checks(lines, with_distinct)


def extract_checks_from_raw(
    extracts: DataFrame, with_distinct: bool = False, prepared: DataFrame | None = None
) -> DataFrame:
    """The same checks computed from raw lines without the keep-first sort.

    The kept line of a key is the one with the smallest ``cicid``, so its values are
    ``min_by(value, cicid)`` per (extract, key): a hash aggregation that combines
    map-side, so a repeated key shrinks before the shuffle. Equal ``cicid`` means
    identical lines, so ties cannot disagree. A line without ``cicid`` comes last.
    """
    lines = prepared if prepared is not None else drop_zero_keys(prepare_lines(extracts))
    cicid = F.coalesce("cicid", F.lit(float("inf")))  # min_by passes over NULL
    per_key = lines.groupBy("extract_file", "admnum").agg(
        F.min_by("i94yr", cicid).alias("i94yr"),
        F.min_by("i94mon", cicid).alias("i94mon"),
        F.min_by("arrival_date", cicid).alias("arrival_date"),
    )
    return _summarise_checks(per_key, with_distinct)


def with_every_extract(per_extract: DataFrame, extracts: DataFrame) -> DataFrame:
    """Adds a row of NULLs for each raw extract that ``per_extract`` lacks, such as one
    whose lines all carry the placeholder key."""
    names = extracts.select(F.col("extract_file").alias("_name")).distinct()
    joined = names.join(per_extract, F.col("_name").eqNullSafe(F.col("extract_file")), "left")
    return joined.withColumn("extract_file", F.col("_name")).drop("_name")


def checks_of_every_extract(checks: DataFrame, extracts: DataFrame) -> DataFrame:
    """The checks with a failing row of zero counts for each extract without a kept line."""
    counted = with_every_extract(checks.drop("period_year", "period_month"), extracts)
    return with_extract_period(counted.fillna(0).fillna(False))


def to_facts(lines: DataFrame) -> DataFrame:
    """Projects kept lines of passing extracts to the fact columns, cleaned."""
    arrival, departure = F.col("arrival_date"), F.col("departure_date")
    return lines.select(
        F.col("admnum").cast("long").alias("admnum"),
        null_invalid_age(F.col("i94bir")).alias("i94bir"),
        null_invalid_gender(F.col("gender")).alias("gender"),
        to_int_code(F.col("i94visa")).alias("i94visa"),
        to_int_code(F.col("i94cit")).alias("i94cit"),
        to_int_code(F.col("i94res")).alias("i94res"),
        F.col("i94addr"),
        to_int_code(F.col("i94mode")).alias("i94mode"),
        F.dayofmonth(arrival).cast("long").alias("arrival_day"),
        F.month(arrival).cast("long").alias("arrival_month"),
        F.year(arrival).cast("long").alias("arrival_year"),
        fill_sentinel(F.dayofmonth(departure)).alias("departure_day"),
        fill_sentinel(F.month(departure)).alias("departure_month"),
        fill_sentinel(F.year(departure)).alias("departure_year"),
        fill_sentinel(stay_days(departure, arrival)).alias("length_of_stay"),
    )


@dataclass
class StagedExtracts:
    """Kept lines and per-extract checks of any number of extracts, lazily."""

    lines: DataFrame
    checks: DataFrame

    def passing_checks(self) -> DataFrame:
        return self.checks.filter(F.col("passed"))

    def passing_lines(self) -> DataFrame:
        """Kept lines of the extracts that pass.

        The passing checks are broadcast: a passing extract has a parsed name, and
        names encode one month of one year in 2000-2099, so there are at most 1,200
        rows. Broadcasting keeps the large side where it is instead of shuffling it on
        the dozen extract names.
        """
        passing = self.passing_checks().select("extract_file")
        return self.lines.join(F.broadcast(passing), "extract_file", "left_semi")

    def facts(self) -> DataFrame:
        return to_facts(self.passing_lines())


def stage_extracts(extracts: DataFrame, with_distinct: bool = False) -> StagedExtracts:
    """Stages every extract in ``extracts``, each validated on its own (lazily)."""
    prepared = drop_zero_keys(prepare_lines(extracts))
    return StagedExtracts(
        lines=kept_lines(extracts, prepared), checks=extract_checks_from_raw(extracts, with_distinct, prepared)
    )


def fact_table(extracts: DataFrame) -> DataFrame:
    """The fact rows of every extract that passes staging (lazy)."""
    return stage_extracts(extracts).facts()


def describe_failure(row: dict) -> str:
    reasons = []
    if row.get("kept_lines", 0) == 0:
        reasons.append("no line remains")
    if row.get("null_keys"):
        reasons.append(f"{row['null_keys']} NULL admission numbers")
    if row.get("wrong_period_lines"):
        reasons.append(f"{row['wrong_period_lines']} lines outside the declared year and month")
    if row.get("arrivals_outside"):
        reasons.append(f"{row['arrivals_outside']} arrival days missing or outside the month")
    return "; ".join(reasons) or "unparseable extract name"


def validate_month(extracts: DataFrame, period: Period) -> tuple[StagedExtracts, dict]:
    """Runs one period's checks (one Spark action) and returns its staged lines, still lazy.

    Nothing is written before or by the checks. They come from an aggregation that combines
    map-side, so the full lines are shuffled only once, by the step that uses them. Raises
    ``StagingError`` when the month fails.
    """
    staged = stage_extracts(read_monthly_extract(extracts, period))
    rows = [r.asDict() for r in staged.checks.collect()]
    if not rows:
        raise StagingError(f"{period}: extract {period.extract_file} has no line after dropping zero keys", rows)
    row = rows[0]
    if not row["passed"]:
        raise StagingError(f"{period}: {describe_failure(row)}", rows)
    return staged, row


def stage_month(extracts: DataFrame, period: Period) -> DataFrame:
    """Validated facts of one month; raises ``StagingError`` when a check fails."""
    staged, _ = validate_month(extracts, period)
    return to_facts(staged.lines).select(*FACT_COLUMNS)


# Reference SQL (DuckDB dialect) for the fact table, used by the tests as an independent
# check of the rules above. It defines the CTEs kept_lines, extract_checks and facts over
# the raw table arrival_extracts; queries over facts append their own SELECT. DuckDB
# rounds a double cast to an integer, so values are truncated with trunc() first.
FACT_TABLE_SQL = r"""
WITH raw_lines AS (
    SELECT * REPLACE (
        CASE WHEN isnan(cicid) THEN NULL ELSE cicid END AS cicid,
        CASE WHEN isnan(i94yr) THEN NULL ELSE i94yr END AS i94yr,
        CASE WHEN isnan(i94mon) THEN NULL ELSE i94mon END AS i94mon,
        CASE WHEN isnan(i94cit) THEN NULL ELSE i94cit END AS i94cit,
        CASE WHEN isnan(i94res) THEN NULL ELSE i94res END AS i94res,
        CASE WHEN isnan(arrdate) THEN NULL ELSE arrdate END AS arrdate,
        CASE WHEN isnan(i94mode) THEN NULL ELSE i94mode END AS i94mode,
        CASE WHEN isnan(depdate) THEN NULL ELSE depdate END AS depdate,
        CASE WHEN isnan(i94bir) THEN NULL ELSE i94bir END AS i94bir,
        CASE WHEN isnan(i94visa) THEN NULL ELSE i94visa END AS i94visa,
        CASE WHEN isnan(biryear) THEN NULL ELSE biryear END AS biryear,
        CASE WHEN isnan(admnum) THEN NULL ELSE admnum END AS admnum
    ),
    2000 + TRY_CAST(regexp_extract(extract_file, '^i94_([a-z]{3})([0-9]{2})_sub\.parquet$', 2) AS INTEGER) AS period_year,
    CASE regexp_extract(extract_file, '^i94_([a-z]{3})([0-9]{2})_sub\.parquet$', 1)
        WHEN 'jan' THEN 1 WHEN 'feb' THEN 2 WHEN 'mar' THEN 3 WHEN 'apr' THEN 4
        WHEN 'may' THEN 5 WHEN 'jun' THEN 6 WHEN 'jul' THEN 7 WHEN 'aug' THEN 8
        WHEN 'sep' THEN 9 WHEN 'oct' THEN 10 WHEN 'nov' THEN 11 WHEN 'dec' THEN 12 END AS period_month
    FROM arrival_extracts
),
dated_lines AS (
    SELECT *,
        DATE '1960-01-01' + TRY_CAST(trunc(arrdate) AS INTEGER) AS arrival_date,
        DATE '1960-01-01' + TRY_CAST(trunc(depdate) AS INTEGER) AS departure_date
    FROM raw_lines
),
kept_lines AS (
    SELECT * FROM dated_lines
    WHERE admnum IS DISTINCT FROM 0
    QUALIFY row_number() OVER (PARTITION BY extract_file, admnum ORDER BY cicid) = 1
),
extract_checks AS (
    SELECT extract_file, period_year, period_month,
        count(*) AS kept_lines,
        count_if(i94yr IS NULL OR i94mon IS NULL OR period_year IS NULL OR period_month IS NULL
                 OR i94yr <> period_year OR i94mon <> period_month) AS wrong_period_lines,
        count_if(arrival_date IS NULL OR period_year IS NULL OR year(arrival_date) <> period_year
                 OR month(arrival_date) <> period_month) AS arrivals_outside,
        count_if(TRY_CAST(admnum AS BIGINT) IS NULL) AS null_keys
    FROM kept_lines
    GROUP BY extract_file, period_year, period_month
),
empty_extracts AS (
    SELECT extract_file, period_year, period_month FROM raw_lines
    EXCEPT SELECT extract_file, period_year, period_month FROM kept_lines
),
passing_lines AS (
    SELECT * FROM kept_lines
    WHERE extract_file IN (
        SELECT extract_file FROM extract_checks
        WHERE period_year IS NOT NULL AND period_month IS NOT NULL AND kept_lines > 0
          AND wrong_period_lines = 0 AND arrivals_outside = 0 AND null_keys = 0)
),
facts AS (
    SELECT
        CAST(admnum AS BIGINT) AS admnum,
        CASE WHEN i94bir >= 0 THEN i94bir END AS i94bir,
        CASE WHEN gender IN ('M', 'F', 'X', 'U') THEN gender END AS gender,
        TRY_CAST(trunc(i94visa) AS INTEGER) AS i94visa,
        TRY_CAST(trunc(i94cit) AS INTEGER) AS i94cit,
        TRY_CAST(trunc(i94res) AS INTEGER) AS i94res,
        i94addr,
        TRY_CAST(trunc(i94mode) AS INTEGER) AS i94mode,
        CAST(day(arrival_date) AS BIGINT) AS arrival_day,
        CAST(month(arrival_date) AS BIGINT) AS arrival_month,
        CAST(year(arrival_date) AS BIGINT) AS arrival_year,
        CAST(COALESCE(day(departure_date), -9999) AS BIGINT) AS departure_day,
        CAST(COALESCE(month(departure_date), -9999) AS BIGINT) AS departure_month,
        CAST(COALESCE(year(departure_date), -9999) AS BIGINT) AS departure_year,
        CAST(COALESCE(departure_date - arrival_date, -9999) AS BIGINT) AS length_of_stay
    FROM passing_lines
)
"""
