"""Reporting periods and the labels derived from them.

A period is one calendar month. Extract files are named ``i94_{mon}{yy}_sub.parquet``,
staged files use the short label ``{mon}{yy}`` and report tables the prefix
``{mon}{yyyy}``, all in lower case.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case English month abbreviations, January first.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

# Extract file names: i94_ + month abbreviation + two-digit year + _sub.parquet.
EXTRACT_FILE_PATTERN = r"^i94_([a-z]{3})([0-9]{2})_sub\.parquet$"


@dataclass(frozen=True, order=True)
class Period:
    year: int
    month: int

    def __post_init__(self):
        if not 1 <= self.month <= 12:
            raise ValueError(f"month out of range: {self.month}")

    @property
    def mon(self) -> str:
        return MONTH_ABBREVIATIONS[self.month - 1]

    @property
    def file_label(self) -> str:
        return f"{self.mon}{self.year % 100:02d}"

    @property
    def report_prefix(self) -> str:
        return f"{self.mon}{self.year:04d}"

    @property
    def extract_file(self) -> str:
        return f"i94_{self.file_label}_sub.parquet"

    def previous(self) -> "Period":
        return Period(self.year - 1, 12) if self.month == 1 else Period(self.year, self.month - 1)

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Accepts ``YYYY-MM``."""
        year, month = text.split("-")[:2]
        return cls(int(year), int(month))

    @classmethod
    def from_extract_file(cls, name: str) -> "Period":
        import re

        m = re.match(EXTRACT_FILE_PATTERN, name)
        if not m or m.group(1) not in MONTH_ABBREVIATIONS:
            raise ValueError(f"not an extract file name: {name!r}")
        return cls(2000 + int(m.group(2)), MONTH_ABBREVIATIONS.index(m.group(1)) + 1)

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


def year_of_all_months(year: int) -> list[Period]:
    return [Period(year, m) for m in range(1, 13)]


def _month_number_map() -> Column:
    pairs = []
    for i, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.create_map(*pairs)


def extract_period_year(extract_file: Column) -> Column:
    """Year encoded in an extract file name (2000 + yy), NULL when the name does not parse."""
    yy = F.regexp_extract(extract_file, EXTRACT_FILE_PATTERN, 2)
    return F.when(yy != "", (F.lit(2000) + yy.cast("int")).cast("int"))


def extract_period_month(extract_file: Column) -> Column:
    """Month encoded in an extract file name, NULL when the name does not parse."""
    mon = F.regexp_extract(extract_file, EXTRACT_FILE_PATTERN, 1)
    return F.try_element_at(_month_number_map(), mon).cast("int")


def file_label(year: Column, month: Column) -> Column:
    """``jan16`` style label of a year and month column."""
    mon = F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month.cast("int"))
    return F.concat(mon, F.lpad((year % 100).cast("string"), 2, "0"))


def report_prefix(year: Column, month: Column) -> Column:
    """``jan2016`` style prefix of a year and month column."""
    mon = F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), month.cast("int"))
    return F.concat(mon, F.lpad(year.cast("string"), 4, "0"))
