"""A lasting feed of the changes that each delivery makes to the fact table.

The feed keeps the line that counts for each extract and admission number. A delivery is
merged into these by key: of two lines the one with the smaller ``cicid`` counts, in
whatever order they come. So a late batch reads its own lines and the kept ones of the
extracts it touches, never a month's raw lines again, and writes only lines that took a
key over. The counts behind each extract's validation are kept as sums in the same way.

A delivery's changes come into force when its rows are appended to the log, as a single
file. What a stopped run wrote before that is named nowhere, and a delivery that the log
holds is passed over when it is replayed.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfarer.operators.staging import STAGED_LINE_COLUMNS, describe_failure, extract_checks, keep_first, kept_lines, to_facts
from wayfarer.period import Period
from wayfarer.schemas import ARRIVAL_EXTRACT_SCHEMA, FACT_COLUMNS, FACT_SCHEMA
from wayfarer.streaming.ingest import start_deliveries
from wayfarer.workspace import save_for_run

log = logging.getLogger(__name__)

COUNTS = ["kept_lines", "wrong_period_lines", "arrivals_outside", "null_keys"]
LOG_SCHEMA = (
    "delivered_at timestamp, extract_file string, written string, "
    + ", ".join(f"{c} bigint" for c in COUNTS)
    + ", passed boolean, reason string"
)
LINE = ["cicid", *STAGED_LINE_COLUMNS]
KEY = ["admnum", "arrival_year", "arrival_month"]
CHANGE_COLUMNS = ["delivered_at", "change", *FACT_COLUMNS]


def _passes(name: str, counts: dict[str, int]) -> bool:
    """Whether an extract with these counts gives facts, by the rules of staging."""
    try:
        Period.from_extract_file(name)
    except ValueError:
        return False
    return counts["kept_lines"] > 0 and not any(counts[c] for c in COUNTS[1:])


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Facts that differ, by admission and arrival month: ``change`` and the new values, or the last ones of a delete."""
    others = [c for c in FACT_COLUMNS if c not in KEY]
    old = before.select(*KEY, F.struct(*others).alias("old"))
    new = after.select(*KEY, F.struct(*others).alias("new"))
    joined = old.join(new, KEY, "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    values = joined.select(change.alias("change"), *KEY, F.coalesce("new", "old").alias("v"))
    return values.select("change", *[F.col(c) if c in KEY else F.col(f"v.{c}").alias(c) for c in FACT_COLUMNS])


@dataclass(frozen=True)
class ChangeFeed:
    """The feed under ``root``, a folder on shared storage. One job may write at a time."""

    spark: SparkSession
    root: str

    def deliveries(self) -> DataFrame:
        """One row per delivery and extract: whether the month had facts after it, and why not."""
        self.spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").parquet(f"{self.root}/log")
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log")

    def changes(self) -> DataFrame:
        """All changes so far. Applied by ``delivered_at`` to an empty table, they give the fact table."""
        schema = T.StructType([T.StructField("delivered_at", T.TimestampType()), T.StructField("change", T.StringType()), *FACT_SCHEMA.fields])
        folders = [r[0] for r in self.deliveries().select("written").distinct().collect()]  # one a delivery
        if not folders:
            return self.spark.createDataFrame([], schema).select(*CHANGE_COLUMNS)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/changes/{x}" for x in folders]).select(*CHANGE_COLUMNS)

    def _kept(self, folders: list[str], names: list[str], like: DataFrame) -> DataFrame:
        """The line that counts for each key of some extracts; only their folders are read."""
        if not folders:
            return like.filter(F.lit(False))
        lines = self.spark.read.schema(like.schema).option("basePath", f"{self.root}/kept")
        found = lines.parquet(*[f"{self.root}/kept/written={x}" for x in folders]).filter(F.col("extract_file").isin(names))
        return keep_first(found.select(*LINE), ["extract_file", "admnum"], [F.col("cicid").asc_nulls_last()])

    def add(self, at: datetime, names: list[str], lines: DataFrame) -> bool:
        """Merges the ``lines`` delivered at one time for some extracts, and appends what they change.

        Extracts that the log already holds for this time are passed over; False means all were.
        """
        known = self.deliveries().filter(F.col("extract_file").isin(names)).collect()  # a row for each delivery of these extracts
        done = {r["extract_file"] for r in known if r["delivered_at"] == at}
        names = [n for n in names if n not in done]
        if not names:
            return False
        known = [r for r in known if r["extract_file"] in names]
        new = kept_lines(lines.filter(F.col("extract_file").isin(names))).select(*LINE)
        kept = self._kept(sorted({r["written"] for r in known}), names, new)
        same_key = F.col("n.extract_file").eqNullSafe(F.col("k.extract_file")) & F.col("n.admnum").eqNullSafe(F.col("k.admnum"))
        first = F.col("k.extract_file").isNull() | (F.col("n.cicid") < F.col("k.cicid")) | (F.col("k.cicid").isNull() & F.col("n.cicid").isNotNull())
        met = new.alias("n").join(kept.alias("k"), same_key, "left").filter(first)
        taken = save_for_run(met.select(*[F.struct(*[f"{x}.{c}" for c in LINE]).alias(x) for x in "nk"]), "taken-keys")
        won, lost = taken.select("n.*"), taken.select("k.*").filter("extract_file is not null")

        before = {name: {c: sum(r[c] for r in known if r["extract_file"] == name) for c in COUNTS} for name in names}
        gained = {name: dict.fromkeys(COUNTS, 0) for name in names}
        sides = [extract_checks(side).select(F.lit(sign).alias("sign"), "extract_file", *COUNTS) for sign, side in ((1, won), (-1, lost))]
        for r in sides[0].unionByName(sides[1]).collect():  # two rows an extract
            for c in COUNTS:
                gained[r["extract_file"]][c] += r["sign"] * r[c]
        after = {name: {c: before[name][c] + gained[name][c] for c in COUNTS} for name in names}
        had, has = ({n for n in names if _passes(n, counts[n])} for counts in (before, after))
        for name in sorted(had - has):
            log.warning("extract %s loses its facts with the delivery of %s: %s", name, at, describe_failure(after[name]))

        # Where a month had facts and keeps them, only the keys taken over can differ.
        stayed, fell, rose = sorted(had & has), sorted(had - has), sorted(has - had)
        old_lines, new_lines = lost.filter(F.col("extract_file").isin(stayed)), won.filter(F.col("extract_file").isin(stayed))
        if fell:
            old_lines = old_lines.unionByName(kept.filter(F.col("extract_file").isin(fell)))
        if rose:
            merged = keep_first(kept.unionByName(won).filter(F.col("extract_file").isin(rose)), ["extract_file", "admnum"], [F.col("cicid").asc_nulls_last()])
            new_lines = new_lines.unionByName(merged)
        written = uuid.uuid4().hex
        found = fact_changes(to_facts(old_lines), to_facts(new_lines)).select(F.lit(at).alias("delivered_at"), "*")
        found.write.parquet(f"{self.root}/changes/{written}")
        won.hint("rebalance", "extract_file").write.partitionBy("extract_file").parquet(f"{self.root}/kept/written={written}")
        rows = [(at, n, written, *(gained[n][c] for c in COUNTS), n in has, None if n in has else describe_failure(after[n])) for n in names]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        return True


def follow_deliveries(spark: SparkSession, extracts_dir: str, feed: ChangeFeed, schema=ARRIVAL_EXTRACT_SCHEMA) -> None:
    """Adds to the feed, one by one, the deliveries that came since the last run."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        extracts = spark.read.schema(schema).parquet(extracts_dir)
        touched: dict[datetime, list[str]] = {}
        for r in batch.filter("extract_file is not null").collect():  # a row for each extract of a delivery
            touched.setdefault(r["delivered_at"], []).append(r["extract_file"])
        for at, names in sorted(touched.items()):
            feed.add(at, sorted(names), extracts.filter(F.col("delivered_at") == F.lit(at)))

    query = start_deliveries(spark, extracts_dir, f"{feed.root}/stream", schema, True, handle)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
