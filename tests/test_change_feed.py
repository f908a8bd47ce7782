"""The feed's changes, applied in order, give the fact table after every delivery."""

import datetime

from pyspark.sql import functions as F

from tests.compare import duckdb_connection, duckdb_rows, normalise
from tests.fixtures import JAN, extracts_df, raw_rows
from wayfarer import jobs
from wayfarer.operators.staging import FACT_TABLE_SQL, fact_table
from wayfarer.schemas import FACT_COLUMNS
from wayfarer.streaming.changes import ChangeFeed
from wayfarer.workspace import new_work_dir

TIMES = [datetime.datetime(2016, 2, 6 + i, 2, 0) for i in range(6)]


def _apply(table, changes):
    """The table, by key, after a delivery's changes; each must fit what the table holds."""
    for r in changes:
        fact = tuple(r[c] for c in FACT_COLUMNS)
        key = (r["admnum"], r["arrival_year"], r["arrival_month"])
        assert (key in table) == (r["change"] != "insert")
        assert r["change"] != "update" or table[key] != fact
        assert r["change"] != "delete" or table[key] == fact
        table[key] = fact
        if r["change"] == "delete":
            del table[key]


def _by_delivery(feed_rows):
    found = {}
    for r in feed_rows:
        found.setdefault(r["delivered_at"], []).append(r)
    assert all(len({(r["admnum"], r["arrival_year"], r["arrival_month"]) for r in rows}) == len(rows) for rows in found.values())
    return found


def test_late_lines_replace_break_and_mend_a_month(spark):
    rows = raw_rows()
    batches = [
        rows[1:],  # without the first line of the first admission
        rows[:1],  # which then takes its key over
        [dict(rows[4], cicid=50.0)],  # a later line of a known admission changes nothing
        [dict(rows[0], cicid=60.0, admnum=777.0, arrdate=rows[0]["arrdate"] + 60)],  # outside January
        [dict(rows[0], cicid=59.0, admnum=777.0)],  # an earlier line of the same admission, inside January
        [dict(rows[0], cicid=None, admnum=888.0), dict(rows[0], cicid=None, admnum=888.0), dict(rows[0], admnum=0.0)],
    ]
    feed = ChangeFeed(spark, new_work_dir(spark, "feed"))
    assert feed.changes().count() == 0
    table, so_far = {}, []
    for at, batch in zip(TIMES, batches):
        assert feed.add(at, [JAN], extracts_df(spark, batch))
        assert not feed.add(at, [JAN], extracts_df(spark, batch))  # a replay adds nothing
        new = feed.changes().filter(F.col("delivered_at") == F.lit(at)).collect()
        _apply(table, new)
        so_far += batch
        assert normalise(table.values()) == normalise(fact_table(extracts_df(spark, so_far)).select(*FACT_COLUMNS).collect())
    kinds = [sorted({r["change"] for r in found}) for _, found in sorted(_by_delivery(feed.changes().collect()).items())]
    assert kinds == [["insert"], ["update"], ["delete"], ["insert"], ["insert"]]
    outcome = {r["delivered_at"]: (r["passed"], r["reason"]) for r in feed.deliveries().collect()}
    assert [outcome[at][0] for at in TIMES] == [True, True, True, False, True, True]
    assert "outside the month" in outcome[TIMES[3]][1]


def test_a_run_stopped_before_its_log_entry_can_be_repeated(spark, monkeypatch):
    feed = ChangeFeed(spark, new_work_dir(spark, "feed"))
    batch = extracts_df(spark, raw_rows())
    with monkeypatch.context() as patch:
        patch.setattr("wayfarer.streaming.changes.describe_failure", lambda counts: 1 / 0)
        broken = extracts_df(spark, [dict(r, i94mon=2.0) for r in raw_rows()])
        try:
            feed.add(TIMES[0], [JAN], broken)
        except ZeroDivisionError:
            pass
    assert feed.changes().count() == 0 and feed.deliveries().count() == 0
    assert feed.add(TIMES[0], [JAN], batch) and feed.changes().count() == fact_table(batch).count()


def test_the_feed_follows_every_delivery_and_a_second_run_adds_nothing(spark, small_dir):
    root = new_work_dir(spark, "feed")
    rows = jobs.fact_change_feed(spark, small_dir, root).collect()
    assert jobs.fact_change_feed(spark, small_dir, root).count() == len(rows)
    db, table, found = duckdb_connection(small_dir), {}, _by_delivery(rows)
    times = [r[0] for r in db.execute("SELECT DISTINCT epoch_us(delivered_at) FROM arrival_extracts ORDER BY 1").fetchall()]
    source = db.execute("SELECT sql FROM duckdb_views() WHERE view_name = 'arrival_extracts'").fetchone()[0].split(" AS ", 1)[1].rstrip(";")
    stamps = {int(t.replace(tzinfo=datetime.timezone.utc).timestamp() * 1e6): t for t in found}
    assert set(stamps) <= set(times)
    for t in times:
        _apply(table, found.get(stamps.get(t), []))
        db.execute(f"CREATE OR REPLACE VIEW arrival_extracts AS SELECT * FROM ({source}) WHERE epoch_us(delivered_at) <= {t}")
        assert normalise(table.values()) == duckdb_rows(db, f"{FACT_TABLE_SQL} SELECT {', '.join(FACT_COLUMNS)} FROM facts")
