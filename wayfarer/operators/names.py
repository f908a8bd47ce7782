"""Matching of misspelt names against known ones by edit distance.

A known name is cut into one more piece than edits are allowed, so each name within that
distance still holds one of its pieces, shifted by no more places than there are edits.
Names meet by joining on length, piece number and piece text; only names that share a
piece are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def compared_form(name: Column | str) -> Column:
    """Upper-cased, without blanks around it; accents stay."""
    return F.upper(F.trim(name))


def _numbered(df: DataFrame, column: str, first: str, last: str) -> DataFrame:
    return df.withColumn(column, F.explode(F.expr(f"sequence({first}, {last})")))


def _pieces(df: DataFrame, edits: int) -> DataFrame:
    """``piece``, ``begin`` and ``size`` of every piece of names of ``length`` characters."""
    cut = f"(length * {{}}) div {edits + 1}"
    begin, end = F.expr(cut.format("piece")), F.expr(cut.format("(piece + 1)"))
    return _numbered(df, "piece", "0", str(edits)).withColumns({"begin": begin.cast("int"), "size": (end - begin).cast("int")})


def nearest_names(names: DataFrame, known: DataFrame, edits: int = 2) -> DataFrame:
    """For each distinct ``name``, the nearest of the ``known_name`` within ``edits`` edits, and their ``distance``.

    An edit inserts, deletes or replaces one character (code point). Equally near names
    are all returned; a name with none that near has one row of NULLs. NULL names are
    left out.
    """
    names = names.select("name").filter("name is not null").distinct()
    index = known.select("known_name").filter("known_name is not null").distinct().withColumn("length", F.char_length("known_name"))
    index = _pieces(index, edits).selectExpr("known_name", "length", "piece", "substring(known_name, begin + 1, size) AS text")

    probes = _numbered(names, "length", f"greatest(char_length(name) - {edits}, 0)", f"char_length(name) + {edits}")
    probes = _numbered(_pieces(probes, edits), "shift", str(-edits), str(edits))
    probes = probes.filter("begin + shift >= 0 and begin + shift + size <= char_length(name)")
    probes = probes.selectExpr("name", "length", "piece", "substring(name, begin + shift + 1, size) AS text").distinct()

    pairs = probes.join(index, ["length", "piece", "text"]).select("name", "known_name").distinct()
    near = pairs.withColumn("distance", F.levenshtein("name", "known_name", edits)).filter("distance >= 0")
    nearest = near.withColumn("place", F.rank().over(Window.partitionBy("name").orderBy("distance"))).filter("place = 1")
    return names.join(nearest.drop("place"), "name", "left")
