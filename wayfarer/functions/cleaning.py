"""Value cleaning rules applied while staging raw records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Gender values kept as they are; anything else (other letters, case, blanks) becomes NULL.
VALID_GENDERS = ("M", "F", "X", "U")

# Stand-in for a missing departure day part or length of stay.
MISSING_SENTINEL = -9999


def nan_to_null(c: Column) -> Column:
    """NaN to NULL, so that comparisons and casts treat it as missing."""
    return F.nanvl(c, F.lit(None).cast("double"))


def nan_to_null_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Applies ``nan_to_null`` to every listed column that is present and of type double.

    Built as one projection of SQL expressions, so a wide table costs one call to plan.
    """
    targets = {c for c, t in df.dtypes if c in set(columns) and t in ("double", "float")}
    if not targets:
        return df
    return df.selectExpr(
        *[f"nanvl(`{c}`, CAST(NULL AS DOUBLE)) AS `{c}`" if c in targets else f"`{c}`" for c in df.columns]
    )


def null_invalid_age(c: Column, minimum: float = 0) -> Column:
    """Ages below ``minimum`` or missing become NULL; ``minimum`` itself is kept."""
    return F.when(c >= minimum, c)


def null_invalid_gender(c: Column, allowed=VALID_GENDERS) -> Column:
    """Keeps the gender only when it is exactly one of ``allowed`` (case and blanks count)."""
    return F.when(c.isin(*allowed), c)


def fill_sentinel(c: Column, value: int = MISSING_SENTINEL) -> Column:
    """Missing values become ``value``; the result is a long."""
    return F.coalesce(c.cast("long"), F.lit(value).cast("long"))
