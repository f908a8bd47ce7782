"""A named warehouse is found, filled and refilled by separate jobs."""

import uuid

from tests.compare import spark_rows
from wayfarer import jobs
from wayfarer.operators.quality import Check, monthly_volume_checks, row_count
from wayfarer.sinks.catalog import Warehouse


def _warehouse():
    tag = f"kept_{uuid.uuid4().hex[:8]}"
    return Warehouse(f"{tag}_entries", f"{tag}_climate", f"{tag}_reports")


def test_a_later_session_finds_and_replaces_the_tables(spark, small_dir):
    wh = _warehouse()
    first = spark_rows(jobs.build_lasting_warehouse(spark, small_dir, wh))
    later = spark.newSession()
    assert later.table(wh.fact_table).count() > 0
    assert spark_rows(jobs.build_lasting_warehouse(later, small_dir, wh)) == first


def test_a_month_that_fails_later_loses_its_reports_and_keeps_its_facts(spark, small_dir):
    wh = _warehouse()
    published = jobs.gated_monthly_reports(spark, small_dir, [monthly_volume_checks()[0]], wh).collect()
    assert published and all(r["reports_written"] == 4 for r in published)
    facts = spark.table(wh.fact_table).count()
    never = [*monthly_volume_checks(), Check("many_states", "state_codes", row_count, lambda n: n > 1_000_000)]
    blocked = jobs.gated_monthly_reports(spark, small_dir, never, wh).collect()
    assert len(blocked) == 4 * len(published) and not any(r["reports_written"] for r in blocked)
    left = [t.name for t in spark.catalog.listTables(wh.outputs) if not t.isTemporary]
    assert left and all("_withdrawn_" in name for name in left)
    assert spark.table(wh.fact_table).count() == facts
