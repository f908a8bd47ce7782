"""A hand-built January 2016 extract whose rows each exercise one staging or report rule.

All values are made up for the tests. Row numbers are file order (cicid).
"""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession
from pyspark.sql import types as T

JAN = "i94_jan16_sub.parquet"
DELIVERED = datetime.datetime(2016, 2, 6, 2, 0)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("cicid", T.DoubleType()),
        T.StructField("i94yr", T.DoubleType()),
        T.StructField("i94mon", T.DoubleType()),
        T.StructField("i94cit", T.DoubleType()),
        T.StructField("i94res", T.DoubleType()),
        T.StructField("i94port", T.StringType()),
        T.StructField("arrdate", T.DoubleType()),
        T.StructField("i94mode", T.DoubleType()),
        T.StructField("i94addr", T.StringType()),
        T.StructField("depdate", T.DoubleType()),
        T.StructField("i94bir", T.DoubleType()),
        T.StructField("i94visa", T.DoubleType()),
        T.StructField("gender", T.StringType()),
        T.StructField("admnum", T.DoubleType()),
        T.StructField("visatype", T.StringType()),
        T.StructField("extract_file", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
    ]
)

# admnum, i94res, i94visa, i94mode, i94bir, gender, i94addr, arrdate, depdate
MONTH_ROWS = [
    (90000000001, 111, 2, 1, 30, "F", "NY", 20454, 20464),
    (90000000001, 209, 1, 2, 99, "M", "CA", 20455, 20456),
    (0, 111, 2, 1, 50, "M", "NY", 20485, 20490),
    (90000000002, 111, 2, 1, 41, "F", "NY", 20484, 20489),
    (90000000003, 582, 1, 3, 0, "M", "TX", 20460, 20460),
    (90000000004, 687, 3, 1, -3, "Z", "CA", 20461, None),
    (90000000005, 209, 2, None, 25, "X", "ZZ", 20462, 20460),
    (90000000006, 245, None, 9, 60, "U", None, 20463, 20513),
    (90000000007, 1, 2, 2, 20, None, "QQ", 20464, 20467),
    (90000000008, 2, 1, 7, 45, "m", "99", 20465, 20469),
]


def raw_rows(rows=MONTH_ROWS, extract_file=JAN, year=2016, month=1, overrides=None):
    """Raw lines of the month; ``overrides`` maps a 1-based row number to column values."""
    out = []
    for i, (adm, res, visa, mode, age, gender, addr, arr, dep) in enumerate(rows, start=1):
        row = {
            "cicid": float(i),
            "i94yr": float(year),
            "i94mon": float(month),
            "i94cit": None if res is None else float(res),
            "i94res": None if res is None else float(res),
            "i94port": "NYC",
            "arrdate": None if arr is None else float(arr),
            "i94mode": None if mode is None else float(mode),
            "i94addr": addr,
            "depdate": None if dep is None else float(dep),
            "i94bir": None if age is None else float(age),
            "i94visa": None if visa is None else float(visa),
            "gender": gender,
            "admnum": None if adm is None else float(adm),
            "visatype": "B2",
            "extract_file": extract_file,
            "delivered_at": DELIVERED,
        }
        row.update((overrides or {}).get(i, {}))
        out.append(row)
    return out


def extracts_df(spark: SparkSession, rows):
    return spark.createDataFrame([tuple(r[f.name] for f in RAW_SCHEMA.fields) for r in rows], RAW_SCHEMA)


def code_tables(spark: SparkSession):
    countries = spark.createDataFrame(
        [(111, "FRANCE"), (209, "JAPAN"), (245, "CHINA, PRC"), (582, "MEXICO Air Sea"), (687, "ARGENTINA ")],
        "code int, country_name string",
    )
    channels = spark.createDataFrame(
        [(1, "Air"), (2, "Sea"), (3, "Land"), (9, "Not reported")], "code int, entry_channel string"
    )
    reasons = spark.createDataFrame([(1, "Business"), (2, "Pleasure"), (3, "Student")], "code int, trip_reason string")
    states = spark.createDataFrame(
        [("NY", "NEW YORK"), ("CA", "CALIFORNIA"), ("TX", "TEXAS"), ("99", "All Other Codes")],
        "code string, state_name string",
    )
    ports = spark.createDataFrame(
        [("060", "Leading zero"), ("CP ", "Padded code"), ("AAA", "TOWN, ST ")], "code string, port_name string"
    )
    return {"country": countries, "entry_channel": channels, "trip_reason": reasons, "state": states, "port": ports}


def temperatures(spark: SparkSession):
    values = [
        ("France", 4.0),
        ("France", 8.0),
        ("France", None),
        ("Japan", 10.0),
        ("Japan", 20.0),
        ("JAPAN", 1.0),
        ("Mexico", 22.0),
        ("Argentina", 18.0),
        ("China", None),
    ]
    rows = [
        (f"2000-{i % 12 + 1:02d}-01", t, None if t is None else 0.5, f"City{i}", c, "10.00N", "20.00E")
        for i, (c, t) in enumerate(values)
    ]
    return spark.createDataFrame(
        rows,
        "dt string, averagetemperature double, averagetemperatureuncertainty double, city string, "
        "country string, latitude string, longitude string",
    )
