"""Catalog tables of the pipeline: namespaces, base tables, loads and report tables.

Three namespaces hold the tables: one for admissions and code tables, one for the
temperature history and its summary, one for monthly reports. The fact table is
partitioned by arrival year and month, and a load replaces only the partitions of the
months it writes (dynamic partition overwrite), so reloading a month never duplicates
rows. Every other table is replaced whole on each load.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.period import Period
from wayfarer.schemas import CODE_TABLES, FACT_COLUMNS, FACT_SCHEMA, TEMPERATURE_COLUMNS, TEMPERATURE_SCHEMA


@dataclass(frozen=True)
class Warehouse:
    """Names (and optionally a storage folder) of the pipeline's namespaces."""

    immigration: str = "immigration"
    temperature: str = "temperature"
    outputs: str = "outputs"
    location: str | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "run") -> "Warehouse":
        """Empty namespaces private to one run, stored under the session's shared work folder."""
        from wayfarer.workspace import new_work_dir

        tag = f"{name}_{uuid.uuid4().hex[:10]}"
        return cls(
            immigration=f"{tag}_immigration",
            temperature=f"{tag}_temperature",
            outputs=f"{tag}_outputs",
            location=new_work_dir(spark, "warehouse"),
        )

    @property
    def namespaces(self) -> list[str]:
        return [self.immigration, self.temperature, self.outputs]

    @property
    def fact_table(self) -> str:
        return f"{self.immigration}.us_entries"

    @property
    def erased_table(self) -> str:
        """Admission numbers that no load may bring back."""
        return f"{self.immigration}.erased_admissions"

    @property
    def reports_due_table(self) -> str:
        """Months whose reports must be written again after an erasure."""
        return f"{self.immigration}.reports_due"

    def code_table(self, kind: str) -> str:
        return f"{self.immigration}.{CODE_TABLES[kind][0]}"

    @property
    def temperature_table(self) -> str:
        return f"{self.temperature}.full_temperature_data"

    @property
    def summary_table(self) -> str:
        return f"{self.temperature}.temp_summary"

    def report_table(self, period: Period, name: str) -> str:
        return f"{self.outputs}.{period.report_prefix}_{name}"

    def base_tables(self) -> dict[str, str]:
        """The eight tables the quality checks cover, by short name."""
        tables = {"us_entries": self.fact_table}
        for kind, (short, _, _) in CODE_TABLES.items():
            tables[short] = self.code_table(kind)
        tables["full_temperature_data"] = self.temperature_table
        tables["temp_summary"] = self.summary_table
        return tables


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Sets a session setting for the duration of a block and restores it afterwards."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def insert_replacing_partitions(df: DataFrame, table: str) -> None:
    """Inserts ``df`` into a partitioned table, replacing only the partitions it holds.

    ``insertInto`` follows the session's partition overwrite mode rather than a writer
    option, so dynamic mode is set around the insert; with the static default an
    overwrite would empty every other partition.
    """
    with session_setting(df.sparkSession, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        df.write.mode("overwrite").insertInto(table, overwrite=True)


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_namespaces(spark: SparkSession, wh: Warehouse) -> None:
    """Creates the three namespaces when absent."""
    for ns in wh.namespaces:
        location = f" LOCATION '{wh.location}/{ns}.db'" if wh.location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{ns}`{location}")


def create_tables(spark: SparkSession, wh: Warehouse) -> None:
    """Creates the base tables when absent; the fact table is partitioned by arrival month."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {wh.fact_table} ({_ddl(FACT_SCHEMA)}) USING parquet "
        "PARTITIONED BY (arrival_year, arrival_month)"
    )
    for kind, (_, label, integer_code) in CODE_TABLES.items():
        code_type = "int" if integer_code else "string"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {wh.code_table(kind)} (code {code_type}, `{label}` string) USING parquet"
        )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.temperature_table} ({_ddl(TEMPERATURE_SCHEMA)}) USING parquet")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {wh.summary_table} "
        "(country_name string, mean_temp double, stddev_temp double) USING parquet"
    )


def prepare(spark: SparkSession, wh: Warehouse) -> None:
    create_namespaces(spark, wh)
    create_tables(spark, wh)


def without_erased(facts: DataFrame, wh: Warehouse) -> DataFrame:
    """The facts without those on the warehouse's list of erased admissions, if it has one."""
    spark = facts.sparkSession
    return facts.join(spark.table(wh.erased_table), "admnum", "left_anti") if spark.catalog.tableExists(wh.erased_table) else facts


def load_entries(spark: SparkSession, facts: DataFrame, wh: Warehouse, mode: str = "replace", by_month: bool = False) -> None:
    """Writes facts into the fact table, replacing exactly the arrival months present in ``facts``.

    Rows are bound by position, so the columns are put in the table's own order (the
    partition columns last) before the insert. A month absent from ``facts`` is left
    untouched. ``mode="append"`` adds rows without replacing anything (a second load of
    the same month then duplicates it). Erased admissions are left out. ``by_month`` says
    that the facts come from files of one month each, so they are written without a shuffle.
    """
    if mode not in ("replace", "append"):
        raise ValueError("mode must be 'replace' or 'append'")
    target = spark.table(wh.fact_table).columns
    ordered = without_erased(facts.select(*[F.col(c).cast(FACT_SCHEMA[c].dataType).alias(c) for c in target]), wh).select(*target)
    # Rebalance on the month columns: adaptive execution splits each month into tasks of
    # the advisory size (a plain repartition would send a whole month to one task), so
    # every task writes one well-sized file instead of one small file per month.
    balanced = ordered if by_month else ordered.hint("rebalance", "arrival_year", "arrival_month")
    if mode == "append":
        balanced.write.insertInto(wh.fact_table, overwrite=False)
        return
    insert_replacing_partitions(balanced, wh.fact_table)


def drop_month(spark: SparkSession, wh: Warehouse, period: Period) -> None:
    """Removes one arrival month from the fact table (a month that no longer validates)."""
    spark.sql(
        f"ALTER TABLE {wh.fact_table} DROP IF EXISTS PARTITION "
        f"(arrival_year={period.year}, arrival_month={period.month})"
    )


def loaded_months(spark: SparkSession, wh: Warehouse) -> list[Period]:
    """The arrival months that the fact table holds, from its partition list."""
    partitions = (dict(part.split("=") for part in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {wh.fact_table}").collect())
    return sorted(Period(int(p["arrival_year"]), int(p["arrival_month"])) for p in partitions)


def withdraw_table(spark: SparkSession, table: str) -> None:
    """Moves a table that no longer holds to a name of its own; nothing is deleted."""
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} RENAME TO {table}_withdrawn_{uuid.uuid4().hex[:10]}")


def read_facts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return spark.table(wh.fact_table).select(*FACT_COLUMNS)


def load_code_tables(spark: SparkSession, wh: Warehouse, code_tables: dict[str, DataFrame], truncate: bool = True) -> None:
    """Replaces each code table with the supplied rows (appends when ``truncate`` is False);
    integer codes stay integers and text codes keep their blanks and leading zeros."""
    for kind, df in code_tables.items():
        _, label, integer_code = CODE_TABLES[kind]
        code = F.col("code").cast("int" if integer_code else "string")
        out = df.select(code.alias("code"), F.col(label)).coalesce(1)
        if truncate:
            out.write.mode("overwrite").saveAsTable(wh.code_table(kind))
        else:
            out.write.insertInto(wh.code_table(kind), overwrite=False)


def load_temperatures(spark: SparkSession, wh: Warehouse, temperatures: DataFrame) -> None:
    """Replaces the temperature history, unchanged, laid out by country.

    Range partitioning on (country, city, dt) keeps each country in one contiguous range
    of files while still splitting a country (or a city) with very many lines over
    several tasks; sorting within partitions lets readers filtering a country skip most
    row groups.
    """
    laid_out = (
        temperatures.select(*TEMPERATURE_COLUMNS)
        .repartitionByRange("country", "city", "dt")
        .sortWithinPartitions("country", "city", "dt")
    )
    laid_out.write.mode("overwrite").saveAsTable(wh.temperature_table)


def replace_table(df: DataFrame, table: str) -> None:
    df.write.mode("overwrite").saveAsTable(table)


def write_report(df: DataFrame, wh: Warehouse, period: Period, name: str) -> str:
    """Writes one monthly report as ``{mon}{yyyy}_{name}``, replacing an earlier one.

    The report is aggregated in parallel; only its few result rows move to the one task
    that writes the file.
    """
    table = wh.report_table(period, name)
    df.repartition(1).write.mode("overwrite").saveAsTable(table)
    return table
