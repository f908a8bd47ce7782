"""Table schemas and column lists shared by every stage of the pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the admission fact table, in table order.
FACT_COLUMNS = [
    "admnum",
    "i94bir",
    "gender",
    "i94visa",
    "i94cit",
    "i94res",
    "i94addr",
    "i94mode",
    "arrival_day",
    "arrival_month",
    "arrival_year",
    "departure_day",
    "departure_month",
    "departure_year",
    "length_of_stay",
]

FACT_SCHEMA = T.StructType(
    [
        T.StructField("admnum", T.LongType()),
        T.StructField("i94bir", T.DoubleType()),
        T.StructField("gender", T.StringType()),
        T.StructField("i94visa", T.IntegerType()),
        T.StructField("i94cit", T.IntegerType()),
        T.StructField("i94res", T.IntegerType()),
        T.StructField("i94addr", T.StringType()),
        T.StructField("i94mode", T.IntegerType()),
        T.StructField("arrival_day", T.LongType()),
        T.StructField("arrival_month", T.LongType()),
        T.StructField("arrival_year", T.LongType()),
        T.StructField("departure_day", T.LongType()),
        T.StructField("departure_month", T.LongType()),
        T.StructField("departure_year", T.LongType()),
        T.StructField("length_of_stay", T.LongType()),
    ]
)

# Numeric columns of a raw extract that arrive as doubles and may hold NaN.
RAW_DOUBLE_COLUMNS = [
    "cicid",
    "i94yr",
    "i94mon",
    "i94cit",
    "i94res",
    "arrdate",
    "i94mode",
    "depdate",
    "i94bir",
    "i94visa",
    "count",
    "biryear",
    "admnum",
]

TEMPERATURE_SCHEMA = T.StructType(
    [
        T.StructField("dt", T.StringType()),
        T.StructField("averagetemperature", T.DoubleType()),
        T.StructField("averagetemperatureuncertainty", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
    ]
)
TEMPERATURE_COLUMNS = [f.name for f in TEMPERATURE_SCHEMA.fields]

TEMP_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("country_name", T.StringType()),
        T.StructField("mean_temp", T.DoubleType()),
        T.StructField("stddev_temp", T.DoubleType()),
    ]
)

# The five code tables: catalog name, label column and whether the code is an integer.
CODE_TABLES = {
    "country": ("country_codes", "country_name", True),
    "port": ("port_codes", "port_name", False),
    "entry_channel": ("entry_channel_codes", "entry_channel", True),
    "state": ("state_codes", "state_name", False),
    "trip_reason": ("trip_reason_codes", "trip_reason", True),
}


def code_table_schema(label_col: str, integer_code: bool) -> T.StructType:
    return T.StructType(
        [
            T.StructField("code", T.IntegerType() if integer_code else T.StringType()),
            T.StructField(label_col, T.StringType()),
        ]
    )


# Raw extract lines as delivered: numeric fields are doubles, the rest text.
ARRIVAL_EXTRACT_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in ["cicid", "i94yr", "i94mon", "i94cit", "i94res"]]
    + [T.StructField("i94port", T.StringType())]
    + [T.StructField("arrdate", T.DoubleType()), T.StructField("i94mode", T.DoubleType())]
    + [T.StructField("i94addr", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in ["depdate", "i94bir", "i94visa", "count"]]
    + [T.StructField(c, T.StringType()) for c in ["dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag"]]
    + [T.StructField("biryear", T.DoubleType())]
    + [T.StructField(c, T.StringType()) for c in ["dtaddto", "gender", "insnum", "airline"]]
    + [T.StructField("admnum", T.DoubleType())]
    + [T.StructField(c, T.StringType()) for c in ["fltno", "visatype", "extract_file"]]
    + [T.StructField("delivered_at", T.TimestampType())]
)
