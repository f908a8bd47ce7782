"""Parquet tables of a data folder: ``{data_dir}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wayfarer.schemas import ARRIVAL_EXTRACT_SCHEMA, CODE_TABLES, TEMPERATURE_SCHEMA, code_table_schema


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Reads one table of a data folder. Any Hadoop-compatible path works.

    With a declared schema Spark reads no file footers to infer one, which saves a job
    per table and keeps the column types fixed whatever the files say.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_arrival_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All raw extract lines, every delivered batch, as delivered."""
    return read_table(spark, data_dir, "arrival_extracts", ARRIVAL_EXTRACT_SCHEMA)


def read_city_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_temperatures", TEMPERATURE_SCHEMA)


def read_code_table(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """One code table by kind (country, port, entry_channel, state, trip_reason)."""
    table, label, integer_code = CODE_TABLES[kind]
    return read_table(spark, data_dir, table, code_table_schema(label, integer_code))


def dimension_from_mapping(spark: SparkSession, mapping: dict, kind: str) -> DataFrame:
    """A code table from a caller-supplied code-to-label mapping (kind names the table)."""
    _, label, integer_code = CODE_TABLES[kind]
    rows = [(int(code) if integer_code else str(code), str(name)) for code, name in mapping.items()]
    return spark.createDataFrame(rows, code_table_schema(label, integer_code))


def read_code_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {kind: read_code_table(spark, data_dir, kind) for kind in CODE_TABLES}



class RawTables:
    """Handles on every input table of one data folder, each opened on first use."""

    def __init__(self, extracts=None, temperatures=None, countries=None, ports=None, channels=None, states=None,
                 reasons=None, spark: SparkSession | None = None, data_dir: str | None = None):
        self._given = {
            "extracts": extracts,
            "temperatures": temperatures,
            "country": countries,
            "port": ports,
            "entry_channel": channels,
            "state": states,
            "trip_reason": reasons,
        }
        self._spark, self._data_dir = spark, data_dir

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "RawTables":
        return cls(spark=spark, data_dir=data_dir)

    def _get(self, key: str) -> DataFrame:
        if self._given[key] is None:
            if key == "extracts":
                self._given[key] = read_arrival_extracts(self._spark, self._data_dir)
            elif key == "temperatures":
                self._given[key] = read_city_temperatures(self._spark, self._data_dir)
            else:
                self._given[key] = read_code_table(self._spark, self._data_dir, key)
        return self._given[key]

    @property
    def extracts(self) -> DataFrame:
        return self._get("extracts")

    @property
    def temperatures(self) -> DataFrame:
        return self._get("temperatures")

    @property
    def countries(self) -> DataFrame:
        return self._get("country")

    @property
    def ports(self) -> DataFrame:
        return self._get("port")

    @property
    def channels(self) -> DataFrame:
        return self._get("entry_channel")

    @property
    def states(self) -> DataFrame:
        return self._get("state")

    @property
    def reasons(self) -> DataFrame:
        return self._get("trip_reason")

    def code_tables(self) -> dict[str, DataFrame]:
        return {kind: self._get(kind) for kind in CODE_TABLES}
