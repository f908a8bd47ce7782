"""Numeric codes of the raw records.

Raw codes arrive as doubles (``582.0``). Facts store them as nullable integers. The
legacy text form renders a code as a decimal with one fractional digit, or ``nan``
when the code is missing; ``text_to_code`` parses that text back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfarer.functions.cleaning import nan_to_null


def to_int_code(c: Column) -> Column:
    """Raw double code to a nullable integer; NaN, NULL and values beyond the integer range
    give NULL (a fraction is truncated)."""
    return nan_to_null(c).try_cast("int")


def code_to_text(c: Column) -> Column:
    """Integer or double code to its legacy text: ``582`` gives ``'582.0'``, missing gives ``'nan'``."""
    value = nan_to_null(c.cast("double"))
    # format_string renders NULL as text, so the missing case is handled first.
    return F.when(value.isNull(), F.lit("nan")).otherwise(F.format_string("%.1f", value))


def text_to_code(c: Column) -> Column:
    """Legacy text back to an integer code, through a double; ``'nan'`` and junk give NULL."""
    d = c.try_cast("double")
    return F.when(~F.isnan(d), d.try_cast("int"))
