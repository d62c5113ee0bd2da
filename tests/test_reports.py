"""Operational reports on small made-up polls."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sheetpulse.plans import daily, reports
from sheetpulse.schemas import LANDED_POLL, NUM


def _grid(*territories):
    return [["t"], [], [], ["", "Territory", "3/17/2020"]] + [["", t, "1"] for t in territories]


def test_territory_churn(spark):
    t0, t1, t2 = (dt.datetime(2020, 3, 17, h) for h in (9, 10, 11))
    rows = [
        ("f", t0, "daily", _grid("A", "B"), t0),
        ("f", t1, "daily", _grid("A", "C", "C"), t1),
        ("f", t1, "daily", _grid("A", "C", "C"), t1),
        ("f", t2, "daily", None, t2),
        ("g", t0, "daily", _grid("X"), t0),
    ]
    polls = spark.createDataFrame(rows, LANDED_POLL)
    got = sorted(tuple(r) for r in reports.territory_churn(daily.daily_series(polls), polls).collect())
    assert got == [("f", t1, "B", "removed"), ("f", t1, "C", "added")]


def test_changes_between_consecutive_polls(spark):
    hours = [dt.datetime(2020, 3, 18, h) for h in range(6)]

    def grid(**counts):
        return [["t"], [], [], ["", "Territory", "3/17/2020", "3/18/2020"]] + [["", t, *c] for t, c in counts.items()]

    grids = [
        grid(A=("5", "1"), B=("7", "1")),
        grid(A=("6", "2")),  # A's past day rises; B is missing
        None,  # a failed poll parts nothing
        grid(A=("4", "1"), B=("9", "1")),  # A falls on both days; B is back, so it has nothing to compare with
        [["t"], [], [], ["", "Territory", "3/17/2020"]],  # a successful poll without rows parts its neighbours
        grid(A=("1", "0"), B=("1", "0")),
    ]
    rows = [("f", t, "daily", g, t) for t, g in zip(hours, grids)]
    polls = spark.createDataFrame(rows + rows[1:2], LANDED_POLL)
    past, today = dt.date(2020, 3, 17), dt.date(2020, 3, 18)
    short = lambda df: sorted((r.poll_ts.hour, r.rec_dt, r.rec_territory, int(r.old_value), int(r.new_value)) for r in df.collect())
    assert short(reports.late_edits(polls)) == [(1, past, "A", 5, 6), (3, past, "A", 6, 4)]
    assert short(reports.downward_corrections(polls)) == [(3, past, "A", 6, 4), (3, today, "A", 2, 1)]


def test_feeds_without_a_column_for_today(spark):
    t = dt.datetime(2020, 3, 18, 9)
    header = lambda today_at: [""] * today_at + ["3/18/2020"]
    grids = {
        "seen": header(66), "beyond": ["", "", "3/1/2020", *[""] * 64, "3/18/2020"], "territory column": header(1), "none": None,
    }
    rows = [(f, t, "daily", [[], [], []] + ([h] if h else []), t) for f, h in grids.items()]
    found = {r.feed_id: (r.column_idx, r.last_dt) for r in reports.blind_feeds(spark.createDataFrame(rows, LANDED_POLL)).collect()}
    assert found == {"beyond": (67, dt.date(2020, 3, 1)), "territory column": (None, None), "none": (None, None)}


def test_counts_by_delay_countries_and_retractions(spark):
    past, today = dt.date(2020, 3, 17), dt.date(2020, 3, 18)
    t = [dt.datetime(2020, 3, d, h) for d, h in ((17, 9), (17, 20), (18, 9))]

    def grid(*rows):
        return [["t"], [], [], ["", "Territory", "3/17/2020", "3/18/2020"]] + [["", *r] for r in rows]

    polls = spark.createDataFrame([
        ("f", t[0], "daily", grid(("Chile", "1", "0")), t[0]),
        ("f", t[1], "daily", grid(("Chile", "5", "0"), ("Chile", "1", "0")), t[1]),
        ("f", t[2], "daily", grid(("Chile", "4", "2"), ("CHILE", "3", "0")), t[2]),
        ("g", t[1], "daily", grid(("Chile", "9", "9")), t[1]),
    ], LANDED_POLL)
    triangle = {(r.feed_id, r.rec_dt, r.rec_territory, r.delay_days): int(r.rec_value) for r in reports.reporting_triangle(polls).collect()}
    assert triangle == {
        ("f", past, "Chile", 0): 6, ("f", past, "Chile", 1): 4, ("f", past, "CHILE", 1): 3,
        ("f", today, "Chile", 0): 2, ("f", today, "CHILE", 0): 0, ("g", past, "Chile", 0): 9,
    }
    snapshot = daily.latest_daily_snapshot(polls)
    aliases = spark.createDataFrame([("chile", "CL")], "alias_key string, iso2 string")
    found = {r.rec_dt: (r.iso2, r.n_feeds, int(r.low), int(r.high), int(r.rec_value)) for r in reports.country_daily(snapshot, aliases).collect()}
    assert found == {past: ("CL", 2, 7, 9, 7), today: ("CL", 1, 2, 2, 2)}
    announced = spark.createDataFrame(
        [("f", past, "Chile", 6.0), ("f", past, "Chile", 5.0), ("f", today, "Chile", 2.5), ("f", past, "Peru", 1.0), ("h", past, "Chile", 1.0)],
        "feed_id string, rec_dt date, rec_territory string, rec_value double",
    ).withColumn("rec_value", F.col("rec_value").cast(NUM))
    gone = sorted((r.rec_territory, r.announced_value, r.current_value) for r in reports.retracted_alerts(announced, snapshot, polls).collect())
    assert gone == [("Chile", 6, 4), ("Peru", 1, None)]


def test_time_from_first_showing_to_alert(spark):
    at = lambda h: dt.datetime(2020, 3, 18, h)
    day, columns = dt.date(2020, 3, 18), "feed_id string, rec_dt date, rec_territory string, rec_value int, {} timestamp"
    alerts = spark.createDataFrame([("f", day, "A", 5, at(9)), ("f", day, "A", 6, at(10))], columns.format("ts"))
    series = spark.createDataFrame([("f", day, "A", 5, at(9)), ("f", day, "A", 6, at(8)), ("f", day, "A", 6, at(10))], columns.format("poll_ts"))
    history = spark.createDataFrame([("f", day, "A", 5, at(7))], columns.format("ts"))
    found = {r.rec_value: (r.first_ts, r.latency_sec) for r in reports.alert_latency(alerts, series, history).collect()}
    assert found == {5: (at(7), 7200), 6: (at(8), 7200)}


def test_first_times_of_alerts_are_found_without_moving_sheet_rows(spark):
    day, at = dt.date(2024, 3, 5), lambda h: dt.datetime(2024, 3, 5, h)
    grid = lambda a, b: [[], [], [], ["", "Territory", "3/4/2024", "3/5/2024", "3/5/2024"], ["", "A", "9", a, "2"], ["", "B", "1", b], ["", "", "1", "1"]]
    landed = [("f", at(h), "daily", grid(a, b), at(h)) for h, a, b in [(8, "1,5", "7"), (9, "15", "8"), (10, "16", "8")]]
    polls = spark.createDataFrame(landed, LANDED_POLL)
    keys = spark.createDataFrame([("f", day, "A"), ("f", day, "A"), ("g", day, "B")], "feed_id string, rec_dt date, rec_territory string")
    series = daily.series_of_keys(polls, keys)
    want = [(at(h), day, "A", v) for h, a in ((8, 15), (9, 15), (10, 16)) for v in (2, a)]
    assert sorted(tuple(r)[1:] for r in series.collect()) == want
    released = spark.createDataFrame([("f", at(10), day, "A", Decimal(15))], "feed_id string, ts timestamp, rec_dt date, rec_territory string, rec_value decimal(38,6)")
    history = released.filter("false")
    plan = reports.alert_latency(released, series, history)
    assert [r.first_ts for r in plan.collect()] == [at(8)]
    moved = [line for line in plan._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert not any("cells" in line or "header_dt" in line for line in moved)
