"""Monthly extracts inside the raw arrival table.

Every line carries the name of the extract it came from; the declared period of a line
is parsed from that name, never from the line's own year and month columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.period import Period, extract_period_month, extract_period_year


def read_monthly_extract(extracts: DataFrame, period: Period) -> DataFrame:
    """Every line of one month's extract, all delivered batches.

    The equality filter on ``extract_file`` reaches the Parquet scan, so a store
    partitioned or sorted by extract file reads only that month.
    """
    return extracts.filter(F.col("extract_file") == F.lit(period.extract_file))


def with_extract_period(extracts: DataFrame) -> DataFrame:
    """Adds ``period_year`` and ``period_month`` parsed from ``extract_file``."""
    name = F.col("extract_file")
    return extracts.withColumns(
        {"period_year": extract_period_year(name), "period_month": extract_period_month(name)}
    )
