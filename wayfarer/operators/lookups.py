"""Joins of facts or aggregates with the code tables and the temperature summary.

Code tables hold a few hundred rows and do not grow with the data; the reports join
them after aggregating, so both sides are small. No broadcast is forced here: Spark's
size estimate and adaptive execution pick a broadcast join when a side is small, and a
shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_left(df: DataFrame, dim: DataFrame, code_col: str, label_col: str, as_name: str | None = None) -> DataFrame:
    """Attaches ``dim``'s label of ``df[code_col]``; an unknown or NULL code keeps its row with a NULL label.

    Codes are compared exactly (text codes with case and blanks). Codes are unique in a
    code table, so the join never multiplies rows.
    """
    key = f"__code_{code_col}"
    out = as_name or label_col
    right = dim.select(F.col("code").alias(key), F.col(label_col).alias(out))
    return df.join(right, df[code_col] == right[key], "left").drop(key)


def lookup_left_many(df: DataFrame, lookups: list[tuple[DataFrame, str, str, str | None]]) -> DataFrame:
    """Chains ``lookup_left`` for each ``(dim, code_col, label_col, as_name)``."""
    for dim, code_col, label_col, as_name in lookups:
        df = lookup_left(df, dim, code_col, label_col, as_name)
    return df


def lookup_inner(df: DataFrame, dim: DataFrame, code_col: str, label_col: str) -> DataFrame:
    """Attaches the label and drops rows whose code the table does not know."""
    key = f"__code_{code_col}"
    right = dim.select(F.col("code").alias(key), F.col(label_col))
    return df.join(right, df[code_col] == right[key], "inner").drop(key)


def join_on_name(df: DataFrame, summary: DataFrame, name_col: str, summary_name_col: str = "country_name") -> DataFrame:
    """Matches labels to summary names ignoring trailing blanks on both sides, otherwise exactly.

    Unmatched labels drop; a label that matches k summary rows gives k rows. The label
    keeps its trailing blanks in the output.
    """
    key = "__summary_name"
    right = summary.withColumn(key, F.rtrim(F.col(summary_name_col))).drop(summary_name_col)
    return df.join(right, F.rtrim(df[name_col]) == right[key], "inner").drop(key)


def decode_entries(facts: DataFrame, countries: DataFrame, channels: DataFrame, states: DataFrame, reasons: DataFrame) -> DataFrame:
    """Labels every coded fact column, keeping every fact row.

    The country table is used twice, for citizenship and for residence.
    """
    return lookup_left_many(
        facts,
        [
            (countries, "i94cit", "country_name", "citizenship_country"),
            (countries, "i94res", "country_name", "residence_country"),
            (channels, "i94mode", "entry_channel", None),
            (states, "i94addr", "state_name", None),
            (reasons, "i94visa", "trip_reason", None),
        ],
    )
