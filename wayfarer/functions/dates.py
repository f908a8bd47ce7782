"""Dates in the arrival records are day counts since 1960-01-01 (the SAS epoch)."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SAS_EPOCH = datetime.date(1960, 1, 1)


def sas_to_date(days: Column) -> Column:
    """Day count since 1960-01-01 to a date; NULL and NaN stay missing.

    The count is truncated to whole days before it is added, because ``date_add``
    only takes an integer offset; a count beyond the integer range is treated as missing.
    """
    clean = F.nanvl(days.cast("double"), F.lit(None).cast("double"))
    return F.date_add(F.lit(SAS_EPOCH), clean.try_cast("int"))


def stay_days(departure: Column, arrival: Column) -> Column:
    """Whole days from arrival to departure; zero or negative when the dates say so."""
    return F.datediff(departure, arrival).cast("long")


def date_parts(date: Column, prefix: str) -> list[Column]:
    """Day, month and year of a date as ``{prefix}_day``, ``{prefix}_month`` and ``{prefix}_year`` longs."""
    return [
        F.dayofmonth(date).cast("long").alias(f"{prefix}_day"),
        F.month(date).cast("long").alias(f"{prefix}_month"),
        F.year(date).cast("long").alias(f"{prefix}_year"),
    ]
