"""Aggregations used by the reports and checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_by(df: DataFrame, keys: list[str], c: str, alias: str) -> DataFrame:
    """Mean of ``c`` per group; a NULL key value is its own group."""
    return df.groupBy(*keys).agg(F.avg(c).alias(alias))


def integer_mean(c: str) -> Column:
    """Sum divided by count of the non-NULL values, truncated toward zero to a long."""
    return F.expr(f"CASE WHEN count(`{c}`) > 0 THEN sum(`{c}`) div count(`{c}`) END").cast("long")


def integer_mean_by(df: DataFrame, keys: list[str], c: str, alias: str, exact: bool = False) -> DataFrame:
    """Mean of a long column per group: truncated to a whole number, or exact as a double."""
    agg = F.avg(c) if exact else integer_mean(c)
    return df.groupBy(*keys).agg(agg.alias(alias))


def count_by(df: DataFrame, keys: list[str], alias: str = "count") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def mean_stddev_by(df: DataFrame, keys: list[str], c: str) -> DataFrame:
    """Mean and population standard deviation (divide by n) of the non-NULL values."""
    return df.groupBy(*keys).agg(F.avg(c).alias("mean_temp"), F.stddev_pop(c).alias("stddev_temp"))


def count_rows(df: DataFrame) -> Column:
    return F.count(F.lit(1))


def count_mismatches(a: Column, b: Column) -> Column:
    """Rows where the two columns differ; a missing value on either side counts as different."""
    return F.count_if(~F.coalesce(a == b, F.lit(False)))


def count_distinct_values(cols: list[str]) -> list[Column]:
    """Exact distinct counts of each column, as aggregate columns named ``distinct_{col}``."""
    return [F.count_distinct(c).alias(f"distinct_{c}") for c in cols]


def preview(df: DataFrame, n: int = 5, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows, ordered when ``order_by`` is given (a top-n, not a full sort)."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
