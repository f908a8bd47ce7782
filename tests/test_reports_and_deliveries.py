"""Reports that read one another, deliveries and months loaded in part, public files, and misspelt names."""

import datetime
import random

import pytest

from tests.compare import diff, duckdb_connection, duckdb_rows, spark_rows
from tests.fixtures import JAN, extracts_df, raw_rows
from wayfarer import jobs
from wayfarer.operators.names import nearest_names
from wayfarer.plans import deliveries, dependent_reports, pipeline, public_file, rescue
from wayfarer.sinks.catalog import Warehouse, read_facts

MAIN, LATE = datetime.datetime(2016, 2, 6, 2, 0), datetime.datetime(2016, 3, 20, 3, 30)
MANIFEST = "extract_file string, delivered_at timestamp, expected_lines bigint"


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.run_dependent_reports, dependent_reports.EXAMPLE_REPORTS_SQL),
        (jobs.load_complete_deliveries, deliveries.COMPLETE_DELIVERIES_SQL),
        (jobs.publish_public_use_file, public_file.PUBLIC_ROWS_SQL),
        (jobs.rescue_failed_months, rescue.FACTS_BY_ARRIVAL_SQL),
    ],
)
def test_jobs_match_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    columns = [c[0] for c in duckdb_connection(data_dir).execute(f"DESCRIBE {sql}").fetchall()]
    got, want = spark_rows(job(spark, data_dir).select(*columns)), duckdb_rows(duckdb_connection(data_dir), sql)
    assert got == want, diff(got, want)


def test_tables_are_found_in_joins_and_subqueries_but_not_in_text(spark):
    query = """WITH mine AS (SELECT * FROM First) -- not FROM commented
        SELECT 'FROM quoted' FROM mine JOIN `second` USING (a) WHERE a IN (SELECT a FROM third WHERE b > (SELECT max(b) FROM fourth))"""
    assert dependent_reports.tables_read(spark, query) == {"first", "second", "third", "fourth"}


def test_reports_replace_their_tables_and_leave_no_view(spark):
    wh = Warehouse.fresh(spark, "t_dependent")
    before = {t.name for t in spark.catalog.listTables()}
    for n in (3, 5):
        views = {"numbers": spark.range(n)}
        queries = {"Total": "SELECT sum(id) AS s FROM EVEN", "even": "SELECT * FROM numbers WHERE id % 2 = 0", "own": "SELECT * FROM own"}
        rows = {r["report_name"]: (r["reads"], r["status"], r["row_count"]) for r in dependent_reports.run_reports(spark, queries, views, wh).collect()}
        assert rows == {"Total": (["even"], "written", 1), "even": ([], "written", (n + 1) // 2), "own": (["own"], "cycle", None)}
    assert spark.table(f"{wh.outputs}.Total").first()["s"] == 6
    assert {t.name for t in spark.catalog.listTables()} == before


def test_a_delivery_held_back_is_loaded_once_complete(spark):
    rows = [dict(r, delivered_at=MAIN if r["cicid"] <= 8 else LATE) for r in raw_rows()]
    early = len({r["cicid"] for r in rows if r["delivered_at"] == MAIN})
    late = len({r["cicid"] for r in rows if r["delivered_at"] == LATE})
    manifest = spark.createDataFrame([(JAN, MAIN, early - 1), (JAN, MAIN, 1), (JAN, LATE, late)], MANIFEST)
    wh = Warehouse.fresh(spark, "t_deliveries")

    def load(lines):
        found = deliveries.load_complete_deliveries(spark, extracts_df(spark, lines), manifest, wh)
        return [(r["status"], r["loaded"], r["fact_rows"]) for r in found.orderBy("delivered_at").collect()]

    without_one = [r for r in rows if r["cicid"] != 10]
    for _ in range(2):
        assert load(without_one) == [("complete", True, 6), ("partial", False, 6)]
        assert read_facts(spark, wh).count() == 6
    assert load(rows) == [("complete", True, 8), ("complete", True, 8)]
    assert read_facts(spark, wh).count() == 8
    assert load([r for r in rows if r["cicid"] != 1]) == [("partial", False, 0), ("complete", False, 0)]
    assert read_facts(spark, wh).count() == 0


def test_a_misfiled_line_moves_to_its_month_and_the_rest_load(spark):
    feb = JAN.replace("jan", "feb")
    rows = raw_rows()
    rows.append(dict(rows[0], cicid=20.0, admnum=777.0, arrdate=20490.0))  # January's extract, arrived in February
    rows.append(dict(rows[0], cicid=21.0, admnum=778.0, arrdate=20600.0))  # arrived in a month without an extract
    rows.append(dict(rows[0], cicid=22.0, admnum=779.0, arrdate=None))
    rows.append(dict(rows[0], cicid=1.0, admnum=777.0, arrdate=20491.0, i94mon=2.0, extract_file=feb))
    rows.append(dict(rows[0], cicid=2.0, admnum=rows[0]["admnum"], extract_file=feb))  # the January extract has this number
    rows.append(dict(rows[0], cicid=3.0, admnum=780.0, extract_file=feb))
    wh = Warehouse.fresh(spark, "t_rescue")
    for _ in range(2):
        moved = rescue.load_by_arrival(spark, extracts_df(spark, rows), wh)
        assert [tuple(r) for r in moved.collect()] == [(feb, 2016, 1, 1)]
        facts = {(r["admnum"], r["arrival_month"], r["arrival_day"]) for r in read_facts(spark, wh).collect()}
        assert len(facts) == read_facts(spark, wh).count() == 10  # eight of January, one moved there, one of February
        assert {f for f in facts if f[1] == 2} == {(777, 2, 7)}
    reasons = {(int(r["cicid"]), r["reason"]) for r in spark.table(f"{wh.immigration}.rejected_lines").collect()}
    assert {(21, "month_without_extract"), (22, "no_arrival_day")} <= reasons


def test_months_are_staged_from_the_lines_that_quarantine_accepts(spark):
    rows = [*raw_rows(), dict(raw_rows()[0], cicid=20.0, admnum=777.0, arrdate=20490.0)]
    wh = Warehouse.fresh(spark, "t_quarantine")
    quarantine = pipeline.quarantine_and_accept(spark, extracts_df(spark, rows), wh, f"{wh.location}/accepted")
    assert quarantine.filter("reason = 'arrival_outside'").count() == 1
    assert read_facts(spark, wh).count() == 8


def test_small_groups_lose_age_then_residence_then_their_rows(spark):
    def people(n, res, visa, age):
        return [(2016, 1, res, visa, "F", age, -9999 if i else 5) for i in range(n)]

    rows = people(3, 100, 1, 34.0) + people(2, 100, 1, 35.0) + people(1, 100, 1, 41.0) + people(2, 200, 1, 20.0) + people(1, 300, 1, None) + people(2, 100, 2, 34.0)
    facts = spark.createDataFrame(rows, "arrival_year bigint, arrival_month bigint, i94res int, i94visa int, gender string, i94bir double, length_of_stay bigint")
    found = public_file.public_rows(facts, k=3).groupBy("i94res", "i94visa", "age_band").count().collect()
    assert {tuple(r) for r in found} == {(100, 1, 30, 5), (None, 1, None, 4)}


def test_ordered_files_keep_their_rows_and_serve_each_filter(spark, small_dir):
    wh = Warehouse.fresh(spark, "t_ordered")
    found = jobs.order_fact_table(spark, small_dir, files_per_month=8, wh=wh).collect()
    assert {r["column_name"] for r in found} == {"i94res", "i94addr", "arrival_day"}
    # Eight files a month halve each column's rows once; the rarer half may hold most of its values.
    assert all(r["files_after"] > r["files"] and r["share_read_after"] < 0.8 * r["share_read"] for r in found), [tuple(r) for r in found]
    want = duckdb_rows(duckdb_connection(small_dir), pipeline.FACT_TABLE_CONTENT_SQL)
    assert spark_rows(read_facts(spark, wh)) == want


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_nearest_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    known = {"".join(rng.choices("ABÉ ", k=rng.randint(0, 9))) for _ in range(120)} | {"CÔTE D'IVOIRE", "NIGER", "NIGERIA"}
    names = {"".join(rng.choices("ABÉ ", k=rng.randint(0, 9))) for _ in range(120)} | {"CTE D'IVOIRE", "NIGERI", "ZZZZZZZZ", "NIGER"}
    want = set()
    for name in names:
        near = {k: edit_distance(name, k) for k in known}
        best = min(near.values())
        want |= {(name, k, d) for k, d in near.items() if d == best} if best <= 2 else {(name, None, None)}
    rows = [(n,) for n in [*names, *names, None]]
    found = nearest_names(spark.createDataFrame(rows, "name string"), spark.createDataFrame([(k,) for k in [*known, None]], "known_name string"))
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(want) and set(got) == want
