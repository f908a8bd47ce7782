"""Data-quality checks: a measure on a table plus a pass condition.

A check is configuration, not code to evaluate: its measure is an aggregate ``Column``
over one table and its condition a ``Column`` predicate over the measured value. All
checks on one table are measured in a single aggregation; only the one-row results reach
the driver. A NULL measurement fails its check.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from decimal import Decimal
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.operators.staging import FACT_TABLE_SQL

QUERIES_AT_A_TIME = 8


class QualityCheckError(RuntimeError):
    """Raised when one or more checks fail; ``failed`` names them."""

    def __init__(self, failed: list[str], results: list[dict]):
        super().__init__("quality checks failed: " + ", ".join(failed))
        self.failed = failed
        self.results = results


@dataclass(frozen=True)
class Check:
    """``measure`` maps the table to an aggregate column; ``condition`` maps the value to a boolean.

    ``to_previous`` makes a check of single months compare the measure with that of the latest
    earlier month, as a ratio that is 1 for the first month.
    """

    name: str
    table: str
    measure: Callable[[DataFrame], Column]
    condition: Callable[[Column], Column]
    to_previous: bool = False


def row_count(df: DataFrame) -> Column:
    return F.count(F.lit(1))


def above_zero(value: Column) -> Column:
    return value > 0


def equals_zero(value: Column) -> Column:
    return value == 0


def non_empty(table: str, name: str | None = None) -> Check:
    return Check(name or table, table, row_count, above_zero)


RESULT_SCHEMA = T.StructType(
    [
        T.StructField("check_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def measure_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Evaluates every check lazily: one aggregation per table, combined with ``unionByName``.

    A condition sees its measure as it is, fractions included. Checks against an earlier
    month need single months (``measure_months``) and are refused here.
    """
    of_months = [c.name for c in checks if c.to_previous]
    if of_months:
        raise ValueError(f"checks that compare months can't judge a whole table: {', '.join(of_months)}")
    parts = []
    by_table: dict[str, list[Check]] = {}
    for check in checks:
        by_table.setdefault(check.table, []).append(check)
    for table, group in by_table.items():
        df = tables[table]
        measured = df.agg(*[c.measure(df).alias(f"m{i}") for i, c in enumerate(group)])
        results = [
            F.struct(
                F.lit(c.name).alias("check_name"),
                F.lit(table).alias("table_name"),
                F.col(f"m{i}").cast("double").alias("observed"),
                F.coalesce(c.condition(F.col(f"m{i}")), F.lit(False)).alias("passed"),
            )
            for i, c in enumerate(group)
        ]
        parts.append(measured.select(F.inline(F.array(*results))))
    if not parts:
        raise ValueError("no checks configured")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_checks(
    spark: SparkSession, tables: dict[str, DataFrame], checks: list[Check], raise_on_failure: bool = True
) -> DataFrame:
    """Runs the checks, raises ``QualityCheckError`` on any failure, and returns the results.

    The results are tiny (one row per check), so they are collected once and returned as
    a local DataFrame, which keeps later reads from re-running the measures.
    """
    rows = [r.asDict() for r in measure_checks(tables, checks).collect()]
    failed = [r["check_name"] for r in rows if not r["passed"]]
    if failed and raise_on_failure:
        raise QualityCheckError(failed, rows)
    return spark.createDataFrame([tuple(r[f.name] for f in RESULT_SCHEMA.fields) for r in rows], RESULT_SCHEMA)


@dataclass(frozen=True)
class QueryCheck:
    """A check written as a query: it names its table ``IDENTIFIER(:table)`` and returns one value.

    It runs on each of ``tables``; ``condition`` judges the value, whatever its type.
    """

    name: str
    tables: list[str]
    query: str
    condition: Callable[[Any], bool]


QUERY_RESULTS = "table_name string, check_name string, observed_number double, observed_text string, passed boolean"


def run_query_checks(spark: SparkSession, tables: dict[str, str], checks: list[QueryCheck]) -> DataFrame:
    """Runs each check on each of its tables and returns one row for each pair.

    ``tables`` maps the names that checks use to tables of the catalog. Numbers are
    reported unrounded in ``observed_number``, anything else in ``observed_text``. A query
    that returns NULL or no row fails its check; the others still run.
    """

    def run(asked: tuple[QueryCheck, str]) -> tuple:
        check, table = asked
        row = spark.sql(check.query, args={"table": tables[table]}).first()
        value = None if row is None else row[0]
        number = float(value) if isinstance(value, (int, float, Decimal)) and not isinstance(value, bool) else None
        text = None if value is None or number is not None else str(value).lower() if isinstance(value, bool) else str(value)
        return table, check.name, number, text, value is not None and bool(check.condition(value))

    with ThreadPoolExecutor(max_workers=QUERIES_AT_A_TIME) as pool:
        return spark.createDataFrame(list(pool.map(run, [(c, t) for c in checks for t in c.tables])), QUERY_RESULTS)


def table_query_checks(tables: list[str]) -> list[QueryCheck]:
    """Rows in every table, plausible ages and genders, a full history and upper-case labels."""
    share = "SELECT count_if(gender IS NULL) / count(*) FROM IDENTIFIER(:table) HAVING count(*) > 0"
    upper = "SELECT bool_and(country_name = upper(country_name)) FROM IDENTIFIER(:table)"
    return [
        QueryCheck("row_count", tables, "SELECT count(*) FROM IDENTIFIER(:table)", lambda n: n > 0),
        QueryCheck("mean_age", ["us_entries"], "SELECT avg(i94bir) FROM IDENTIFIER(:table)", lambda age: 18 <= age <= 65),
        QueryCheck("unknown_gender_share", ["us_entries"], share, lambda part: part <= 0.1),
        QueryCheck("first_month", ["full_temperature_data"], "SELECT min(dt) FROM IDENTIFIER(:table)", lambda dt: dt >= "1900-01-01"),
        QueryCheck("upper_case", ["country_codes"], upper, lambda same: same),
    ]


def non_empty_checks(table_names: list[str]) -> list[Check]:
    """The pipeline's configured checks: each table has at least one row."""
    return [non_empty(t) for t in table_names]


def fact_table_checks(fact_table: str = "us_entries", country_table: str = "country_codes") -> list[Check]:
    """A richer configuration for the fact table and the country codes.

    ``known_residence`` needs the country codes beside the facts, so its table is a
    prepared view (see ``residence_code_view``).
    """
    g = F.col("gender")
    return [
        Check("non_empty", fact_table, row_count, above_zero),
        Check("no_null_keys", fact_table, lambda df: F.count_if(F.col("admnum").isNull()), equals_zero),
        Check(
            "unique_keys_per_month",
            fact_table,
            lambda df: F.count(F.lit(1)) - F.count_distinct("admnum", "arrival_year", "arrival_month"),
            equals_zero,
        ),
        Check("valid_gender", fact_table, lambda df: F.count_if(g.isNotNull() & ~g.isin("M", "F", "X", "U")), equals_zero),
        Check("known_residence", "residence_codes", lambda df: F.count_if(F.col("_known").isNull()), equals_zero),
        Check(
            "country_codes_unique",
            country_table,
            lambda df: F.count(F.lit(1)) - F.count_distinct("code"),
            equals_zero,
        ),
    ]


def monthly_volume_checks(fact_table: str = "us_entries") -> list[Check]:
    """Checks of single months: rows, few unknown genders, and no sudden drop in volume."""
    return [
        Check("non_empty", fact_table, row_count, above_zero),
        Check("unknown_gender_share", fact_table, lambda df: F.count_if(F.col("gender").isNull()) / row_count(df), lambda v: v <= 0.1),
        Check("volume_ratio", fact_table, row_count, lambda v: v >= 0.9, to_previous=True),
    ]


def measure_months(facts: DataFrame, checks: list[Check]) -> DataFrame:
    """Every check measured on every arrival month of ``facts``, in one aggregation."""
    months = ["arrival_year", "arrival_month"]
    measured = facts.groupBy(*months).agg(*(c.measure(facts).cast("double").alias(f"m{i}") for i, c in enumerate(checks)))
    in_order = Window.partitionBy(F.lit(0)).orderBy(*months)  # one row a month
    for i, c in enumerate(checks):
        if c.to_previous:
            value = F.when(F.row_number().over(in_order) == 1, 1.0).otherwise(F.try_divide(f"m{i}", F.lag(f"m{i}").over(in_order)))
            measured = measured.withColumn(f"r{i}", value)
    values = [F.col(f"r{i}" if c.to_previous else f"m{i}") for i, c in enumerate(checks)]
    rows = [
        F.struct(F.lit(c.name).alias("check_name"), v.alias("observed"), F.coalesce(c.condition(v), F.lit(False)).alias("passed"))
        for c, v in zip(checks, values)
    ]
    return measured.select(*months, F.inline(F.array(*rows)))


DRIFT_COLUMNS = ["i94cit", "i94res", "i94visa", "i94mode", "i94addr", "gender", "i94bir", "length_of_stay"]


def column_drift(facts: DataFrame, limit: float = 0.1) -> DataFrame:
    """How far each column's values moved since the latest earlier month, for every month but the first.

    ``distance`` is half the sum, over all values, of the differences between their shares
    of the two months: 0 for equal shares, 1 without a common value. NULL and -9999 are
    values like others. Months are counted once per value, so the shuffled rows grow with
    the distinct values, not with the facts.
    """
    months = ["arrival_year", "arrival_month"]
    values = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in DRIFT_COLUMNS)))
    counted = facts.groupBy(*months, *DRIFT_COLUMNS).count().select(*months, "count", values.alias("v")).groupBy(*months, "v").agg(F.sum("count").alias("n"))
    totals = facts.groupBy(*months).agg(F.count(F.lit(1)).alias("total"))
    later = F.lead(F.struct(*months)).over(Window.partitionBy(F.lit(0)).orderBy(*months))  # one row a month
    totals = totals.withColumn("later", later)
    shares = counted.join(F.broadcast(totals), months).withColumn("share", F.col("n") / F.col("total"))
    now = shares.select(F.struct(*months).alias("month"), "v", "share")
    before = shares.filter("later is not null").select(F.col("later").alias("month"), "v", (-F.col("share")).alias("share"))
    moved = now.unionByName(before).groupBy("month", "v").agg(F.abs(F.sum("share")).alias("shift"))
    drift = moved.groupBy("month", "v.column_name").agg((F.sum("shift") / 2).alias("distance"), F.max("shift").alias("largest_shift"))
    compared = totals.filter("later is not null").select(F.col("later").alias("month"))
    return drift.join(F.broadcast(compared), "month", "left_semi").select(
        F.col("month.arrival_year").cast("int").alias("period_year"),
        F.col("month.arrival_month").cast("int").alias("period_month"),
        "column_name", "distance", "largest_shift", (F.col("distance") <= limit).alias("passed"),
    )


# Reference SQL (DuckDB) for the drift of every column of the fact table.
COLUMN_DRIFT_SQL = FACT_TABLE_SQL + """
, cells AS (
    UNPIVOT (SELECT arrival_year * 12 + arrival_month AS month, coalesce(i94cit::VARCHAR, 'null') AS i94cit, coalesce(i94res::VARCHAR, 'null') AS i94res,
             coalesce(i94visa::VARCHAR, 'null') AS i94visa, coalesce(i94mode::VARCHAR, 'null') AS i94mode, coalesce('=' || i94addr, 'null') AS i94addr,
             coalesce(gender, 'null') AS gender, coalesce(i94bir::VARCHAR, 'null') AS i94bir, length_of_stay::VARCHAR AS length_of_stay FROM facts)
    ON i94cit, i94res, i94visa, i94mode, i94addr, gender, i94bir, length_of_stay INTO NAME column_name VALUE v),
shares AS (SELECT month, column_name, v, count(*) / sum(count(*)) OVER (PARTITION BY month, column_name) AS share FROM cells GROUP BY month, column_name, v),
pairs AS (SELECT month, lag(month) OVER (ORDER BY month) AS earlier FROM (SELECT DISTINCT month FROM cells)),
shifts AS (
    SELECT p.month, coalesce(a.column_name, b.column_name) AS column_name, abs(coalesce(a.share, 0) - coalesce(b.share, 0)) AS shift
    FROM pairs p JOIN shares a ON a.month = p.month LEFT JOIN shares b ON b.month = p.earlier AND b.column_name = a.column_name AND b.v = a.v WHERE p.earlier IS NOT NULL
    UNION ALL SELECT p.month, b.column_name, b.share FROM pairs p JOIN shares b ON b.month = p.earlier
    WHERE NOT EXISTS (SELECT 1 FROM shares a WHERE a.month = p.month AND a.column_name = b.column_name AND a.v = b.v))
SELECT CAST((month - 1) // 12 AS INTEGER) AS period_year, CAST((month - 1) % 12 + 1 AS INTEGER) AS period_month, column_name,
       sum(shift) / 2 AS distance, max(shift) AS largest_shift, sum(shift) / 2 <= 0.1 AS passed
FROM shifts GROUP BY month, column_name
"""


def residence_code_view(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Fact rows with a non-NULL residence, each marked with whether the code is known."""
    codes = countries.select(F.col("code").alias("_code"), F.lit(True).alias("_known")).distinct()
    res = facts.select("i94res").filter(F.col("i94res").isNotNull())
    return res.join(codes, res["i94res"] == codes["_code"], "left").select("i94res", "_known")


def key_audit(df: DataFrame, key: str = "admnum", per: list[str] | None = None) -> DataFrame:
    """NULL keys and repeated keys (rows minus distinct keys), overall or per group.

    A declared key is not enforced by the storage; this measures how far the data is from
    it without blocking anything.
    """
    return df.groupBy(*(per or [])).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(key).isNull()).alias("null_keys"),
        (F.count(key) - F.count_distinct(key)).alias("repeated_keys"),
    )
