"""Order of the fact table's files by several columns at once.

Each column is cut into 16 ranges of about equally many rows. The bits of the three range
numbers are interleaved to a position on a Z-curve, and files hold neighbouring
positions. A file then spans a small part of each column, so the minimum and maximum that
Parquet keeps let a filter on any one of them skip most files.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.sinks.catalog import Warehouse, insert_replacing_partitions, loaded_months
from wayfarer.workspace import save_for_run

LAYOUT_COLUMNS = ["i94res", "i94addr", "arrival_day"]
BITS = 4


def _as_number(column: str) -> Column:
    """A column's order as a number; of a text, that of its first two characters."""
    c = F.col(column)
    value = F.ascii(c) * 65536 + F.ascii(F.substring(c, 2, 1)) if column == "i94addr" else c.cast("int")
    return F.coalesce(value, F.lit(-1))


def curve_position(facts: DataFrame) -> Column:
    """Each row's position on the curve; one aggregation finds the ranges."""
    shares = [i / 2**BITS for i in range(1, 2**BITS)]
    cuts = facts.agg(*(F.percentile_approx(_as_number(c), shares).alias(c) for c in LAYOUT_COLUMNS)).first()
    bits = []
    for place, c in enumerate(LAYOUT_COLUMNS):
        part = reduce(add, ((_as_number(c) > cut).cast("int") for cut in cuts[c] or [0]))
        bits += [F.shiftleft(F.shiftright(part, i).bitwiseAND(F.lit(1)), i * len(LAYOUT_COLUMNS) + place) for i in range(BITS)]
    return reduce(add, bits)


def write_ordered(spark: SparkSession, wh: Warehouse, files_per_month: int) -> None:
    """Writes every month of the fact table again in curve order, in about ``files_per_month`` files.

    Rows stay the same. Further columns split a position that holds very many rows.
    """
    # Copied first: a table can't be read while its partitions are replaced.
    facts = save_for_run(spark.table(wh.fact_table), "facts-to-order")
    files = max(1, files_per_month * len(loaded_months(spark, wh)))
    order = ["arrival_year", "arrival_month", "curve", *LAYOUT_COLUMNS, "admnum"]
    placed = facts.withColumn("curve", curve_position(facts)).repartitionByRange(files, *order).sortWithinPartitions(*order)
    insert_replacing_partitions(placed.select(*facts.columns), wh.fact_table)


def file_spans(table: DataFrame) -> DataFrame:
    """The smallest and largest value of each layout column in every file.

    Spark sorts all rows for the smallest text of a group, so rows first collapse to one for
    each file and state.
    """
    ends = (("low", F.min), ("high", F.max))
    numbers = [c for c in LAYOUT_COLUMNS if c != "i94addr"]
    states = table.groupBy(F.input_file_name().alias("file"), "i94addr").agg(*(f(c).alias(f"{name}_{c}") for c in numbers for name, f in ends))
    states = states.withColumns({"low_i94addr": F.col("i94addr"), "high_i94addr": F.col("i94addr")})
    return states.groupBy("file").agg(*(f(f"{name}_{c}").alias(f"{name}_{c}") for c in LAYOUT_COLUMNS for name, f in ends))


def files_read(table: DataFrame) -> DataFrame:
    """For each layout column, the number of files and the mean share of them that a filter on one value must read."""
    files = save_for_run(file_spans(table), "file-spans")
    parts = []
    for c in LAYOUT_COLUMNS:
        # Codes and days: a few hundred values, numbered in their order.
        values = table.select(F.col(c).alias("value")).filter("value IS NOT NULL").distinct()
        values = save_for_run(values.withColumn("place", F.row_number().over(Window.orderBy("value"))), "values")
        low, high = (values.select(F.col("value").alias(f"{x}_{c}"), F.col("place").alias(x)) for x in ("low", "high"))
        spanned = files.join(low, f"low_{c}", "left").join(high, f"high_{c}", "left")
        covered = F.sum(F.coalesce(F.col("high") - F.col("low") + 1, F.lit(0)))
        share = covered / F.nullif(F.count("*") * F.lit(values.count()), F.lit(0))
        parts.append(spanned.agg(F.lit(c).alias("column_name"), F.count("*").alias("files"), share.alias("share_read")))
    return reduce(DataFrame.unionByName, parts)
