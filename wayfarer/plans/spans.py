"""Summaries of single months that merge into reports over any span of them.

Each month keeps, per country of residence, sums and two sketches: one of distinct
admission numbers, one of stays. A new month costs one month of work, and a span is
answered from a few small rows per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators.staging import FACT_TABLE_SQL
from wayfarer.sinks.catalog import Warehouse, insert_replacing_partitions, read_facts

MONTHS = ["arrival_year", "arrival_month"]
SUMMARY_COLUMNS = "i94res int, admissions bigint, age_sum double, ages bigint, admission_sketch binary, stay_sketch binary, files bigint"


def summary_table(wh: Warehouse) -> str:
    return f"{wh.immigration}.month_summaries"


def summarise_months(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Brings the stored summaries up to date and returns them.

    A month is summarised when its facts lie in other files than those summarised before,
    that is, when it is new or was loaded again. Months without facts are left out.
    """
    table = summary_table(wh)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({SUMMARY_COLUMNS}, arrival_year bigint, arrival_month bigint) USING parquet PARTITIONED BY ({', '.join(MONTHS)})")
    names = spark.table(wh.fact_table).select(*MONTHS, F.xxhash64("_metadata.file_path").alias("file")).distinct()
    files = names.groupBy(*MONTHS).agg(F.bit_xor("file").alias("files"))
    current = files.join(spark.table(table).select(*MONTHS, "files").distinct(), [*MONTHS, "files"], "left_semi").collect()  # a row a month
    known = [f"{r.arrival_year}-{r.arrival_month}" for r in current]
    month = F.concat_ws("-", *MONTHS)
    stay = F.when(F.col("length_of_stay") >= 0, F.col("length_of_stay"))
    age = F.when(F.col("i94bir") > 0, F.col("i94bir"))
    fresh = (
        read_facts(spark, wh)
        .filter(~month.isin(known))
        .groupBy(*MONTHS, "i94res")
        .agg(
            F.count(F.lit(1)).alias("admissions"),
            F.sum(age).alias("age_sum"),
            F.count(age).alias("ages"),
            F.hll_sketch_agg("admnum", 14).alias("admission_sketch"),
            F.kll_sketch_agg_bigint(stay).alias("stay_sketch"),
        )
        .join(F.broadcast(files), MONTHS)
    )
    insert_replacing_partitions(fresh.select(*spark.table(table).columns), table)
    return spark.table(table).join(F.broadcast(files), [*MONTHS, "files"], "left_semi")


def report_spans(summaries: DataFrame) -> DataFrame:
    """Admissions, mean age, distinct admissions and median stay per residence for every span of months.

    A span runs from one loaded month through the same or a later one. Distinct numbers
    and medians are estimates within a few per cent; the rest is exact.
    """
    label = F.format_string("%04d-%02d", *MONTHS)
    months = summaries.select(label.alias("month")).distinct()
    ends = months.select(F.col("month").alias("span_start")).join(months.select(F.col("month").alias("span_end")), F.col("span_start") <= F.col("span_end"))
    merged = (
        summaries.withColumn("month", label)
        .join(F.broadcast(ends), F.col("month").between(F.col("span_start"), F.col("span_end")))
        .groupBy("span_start", "span_end", "i94res")
        .agg(
            F.sum("admissions").alias("admissions"),
            F.try_divide(F.sum("age_sum"), F.sum("ages")).alias("average_age"),
            F.hll_sketch_estimate(F.hll_union_agg("admission_sketch")).alias("distinct_admissions"),
            F.kll_merge_agg_bigint("stay_sketch").alias("stays"),
        )
    )
    median = F.when(F.kll_sketch_get_n_bigint("stays") > 0, F.kll_sketch_get_quantile_bigint("stays", F.lit(0.5)).cast("double"))
    return merged.withColumn("median_stay", median).drop("stays")


# Reference SQL (DuckDB) with exact numbers and all stays in place of the estimates.
SPANS_SQL = FACT_TABLE_SQL + """
, months AS (SELECT DISTINCT printf('%04d-%02d', arrival_year, arrival_month) AS month FROM facts)
SELECT a.month AS span_start, b.month AS span_end, i94res, count(*) AS admissions, avg(i94bir) FILTER (i94bir > 0) AS average_age,
       count(DISTINCT admnum) AS distinct_admissions, list(length_of_stay) FILTER (length_of_stay >= 0) AS stays
FROM months a JOIN months b ON a.month <= b.month JOIN facts ON printf('%04d-%02d', arrival_year, arrival_month) BETWEEN a.month AND b.month
GROUP BY ALL
"""
