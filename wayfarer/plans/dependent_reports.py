"""Reports written as queries that read one another's results.

What a report reads is taken from Spark's parsed plan of its query, so subqueries and
joins count and comments don't. Reports run once all that they read are written.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession

from wayfarer.operators.staging import FACT_TABLE_SQL
from wayfarer.plans.reports import temporary_views
from wayfarer.sinks.catalog import Warehouse, create_namespaces, replace_table

log = logging.getLogger(__name__)

# An example set in no particular order: three reports that build on one another, then
# two that read each other and one that reads them, none of which can run.
EXAMPLE_REPORTS = {
    "busy_state_countries": "SELECT DISTINCT i94addr, i94res FROM us_entries WHERE i94addr IN (SELECT i94addr FROM busy_states)",
    "busy_states": "SELECT * FROM state_totals WHERE admissions > (SELECT avg(admissions) FROM state_totals)",
    "state_totals": "SELECT i94addr, count(*) AS admissions FROM us_entries WHERE i94addr IS NOT NULL GROUP BY i94addr",
    "after_loop": "SELECT * FROM loop_a",
    "loop_a": "SELECT * FROM loop_b",
    "loop_b": "SELECT * FROM loop_a",
}


def tables_read(spark: SparkSession, query: str) -> set[str]:
    """The unqualified names, in lower case, of all tables and views that a query reads.

    The query isn't run, and its tables needn't exist. Names that it defines itself
    (``WITH``) are left out, so such a definition must not read a table of its own name.
    """
    parsed = spark.sql(f"EXPLAIN EXTENDED {query}").first()[0].split("== Analyzed Logical Plan ==")[0]
    own = {name.lower() for names in re.findall(r"^\W*CTE \[(.*)\]$", parsed, re.M) for name in names.split(", ")}
    return {name.lower() for name in re.findall(r"'UnresolvedRelation \[([^],]+)\]", parsed)} - own


def _all_read(name: str, reads: dict[str, list[str]]) -> set[str]:
    """The reports that one reads, directly or through others."""
    found, ahead = set(), list(reads[name])
    while ahead:
        other = ahead.pop()
        if other not in found:
            found.add(other)
            ahead += reads[other]
    return found


def run_reports(spark: SparkSession, queries: dict[str, str], views: dict[str, DataFrame], wh: Warehouse) -> DataFrame:
    """Writes each report that can run as the table of its name; returns one row per report.

    Queries name ``views`` and other reports, whatever the order given. ``status`` is
    ``cycle`` for a report that reads itself, directly or through others, ``blocked`` for
    one that reads an unwritten report, else ``written``. Reports that don't run leave an
    earlier table of their name as it is. A query that doesn't parse raises before
    anything is written.
    """
    create_namespaces(spark, wh)
    by_name = {name.lower(): name for name in queries}
    reads = {name: sorted(by_name[t] for t in tables_read(spark, q) if t in by_name) for name, q in queries.items()}
    status = {name: "cycle" for name in queries if name in _all_read(name, reads)}
    tables: dict[str, DataFrame] = {}
    while ready := [n for n in queries if n not in status and all(r in tables for r in reads[n])]:
        for name in ready:
            with temporary_views(spark, views | {r: tables[r] for r in reads[name]}):
                result = spark.sql(queries[name])
            replace_table(result, f"{wh.outputs}.{name}")
            tables[name], status[name] = spark.table(f"{wh.outputs}.{name}"), "written"
    for name in queries:
        if status.setdefault(name, "blocked") != "written":
            log.warning("report %s not written (%s), it reads %s", name, status[name], ", ".join(reads[name]))
    rows = [(n, reads[n], status[n], tables[n].count() if n in tables else None) for n in queries]
    return spark.createDataFrame(rows, "report_name string, reads array<string>, status string, row_count bigint")


EXAMPLE_REPORTS_SQL = FACT_TABLE_SQL + """
, state_totals AS (SELECT i94addr, count(*) AS admissions FROM facts WHERE i94addr IS NOT NULL GROUP BY i94addr),
busy_states AS (SELECT * FROM state_totals WHERE admissions > (SELECT avg(admissions) FROM state_totals)),
busy_state_countries AS (SELECT DISTINCT i94addr, i94res FROM facts WHERE i94addr IN (SELECT i94addr FROM busy_states))
SELECT 'state_totals' AS report_name, CAST([] AS VARCHAR[]) AS reads, 'written' AS status, count(*) AS row_count FROM state_totals
UNION ALL SELECT 'busy_states', ['state_totals'], 'written', count(*) FROM busy_states
UNION ALL SELECT 'busy_state_countries', ['busy_states'], 'written', count(*) FROM busy_state_countries
UNION ALL VALUES ('loop_a', ['loop_b'], 'cycle', NULL), ('loop_b', ['loop_a'], 'cycle', NULL), ('after_loop', ['loop_a'], 'blocked', NULL)
"""
