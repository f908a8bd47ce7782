"""Report changes after late deliveries, checked against a brute-force multiset diff."""

import datetime
from collections import Counter

from tests.fixtures import code_tables, extracts_df, raw_rows, temperatures
from wayfarer.operators.staging import stage_extracts
from wayfarer.plans import reports

MAIN = datetime.datetime(2016, 2, 6, 2, 0)
LATE = datetime.datetime(2016, 3, 20, 3, 30)


def test_changes_match_a_brute_force_diff(spark):
    rows = raw_rows()
    for r in rows:
        r["delivered_at"] = MAIN if r["cicid"] <= 7 else LATE
    lines = extracts_df(spark, rows).repartition(7)
    codes, temps = code_tables(spark), temperatures(spark)
    got = {
        r["report"]: (r["main_rows"], r["final_rows"], r["rows_added"], r["rows_removed"])
        for r in reports.report_changes_after_late_batches(
            lines, codes["country"], codes["entry_channel"], codes["state"], codes["trip_reason"], temps
        ).collect()
    }
    summary = reports.temp_summary(temps)

    def report_rows(subset):
        facts = stage_extracts(extracts_df(spark, subset)).facts()
        built = reports.monthly_reports(
            facts, codes["country"], codes["entry_channel"], codes["state"], codes["trip_reason"], summary, None
        )
        return {name: Counter(map(tuple, df.collect())) for name, df in built.items()}

    before = report_rows([r for r in rows if r["delivered_at"] == MAIN])
    after = report_rows(rows)
    for name in reports.REPORT_NAMES:
        added = sum((after[name] - before[name]).values())
        removed = sum((before[name] - after[name]).values())
        want = (sum(before[name].values()), sum(after[name].values()), added, removed)
        assert got[name] == want, name
    assert any(v[2] or v[3] for v in got.values())
