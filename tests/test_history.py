"""Timelines, archives, signals, estimates and the rule comparison, held against models that take one poll after the other."""

import datetime as dt
import statistics
from collections import defaultdict

import pytest

from sheetpulse.operators.grid import fingerprint, texts_by_name
from sheetpulse.plans import catalog, daily, outlook, reports
from sheetpulse.schemas import ALERT_LOG, LANDED_POLL
from sheetpulse.sources import polls as src

HOUR = dt.timedelta(hours=1)


def landed(spark, tables):
    return src.read_polls(spark, src.table_path(tables, "sheet_polls"))


def grid(days, **counts):
    return [["t"], [], [], ["", "Territory", *(f"{d.month}/{d.day}/{d.year}" for d in days)]] + [["", t, *map(str, c)] for t, c in counts.items()]


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_tasks_keep_no_texts_while_they_look_for_repeated_rows(spark):
    texts = spark.range(0, 60_000, 1, 1).selectExpr("'f' feed_id", "if(id % 7 = 0, null, array(string(id % 25000), null)) cells")
    found = texts_by_name(texts.withColumn("name", fingerprint("feed_id", "cells")))
    assert found.count() == texts.distinct().count() == found.select("cells").distinct().count()
    before_moving = found._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")[1]
    assert "_unlike_recent" in before_moving and "Aggregate" not in before_moving


def test_outbreak_signals(spark):
    days = [dt.date(2020, 3, 1) + dt.timedelta(i) for i in range(12)]
    steady, falling = [5] * 9 + [6, 5, 5], [0, 1, 2, 3, 4, 5, 6, 0, 0, 0, 0, 0]
    # The sample deviation of 2, 2, 2, 4, 6, 6, 6 is 2, around 4.
    exact, above = [2, 2, 2, 4, 6, 6, 6, 0, 0, 10, 0, 0], [2, 2, 2, 4, 6, 6, 6, 0, 0, 10.000001, 0, 0]
    now = dt.datetime(2020, 3, 12, 9)
    polls = spark.createDataFrame([("f", now, "daily", grid(days, A=steady, B=falling, C=exact, D=above), now)], LANDED_POLL)
    found = {(r.rec_territory, r.rec_dt): (r.baseline, r.threshold) for r in outlook.outbreak_signals(polls).collect()}
    assert found == {("A", days[9]): (5.0, 5.0), ("D", days[9]): (4.0, 10.0)}


def test_outbreak_signals_equal_plain_statistics(spark, sf001):
    polls, counts = landed(spark, sf001), defaultdict(int)
    for r in daily.latest_daily_snapshot(polls, width=None).collect():
        if r.rec_dt <= r.poll_ts.date():
            counts[r.feed_id, r.rec_territory, r.rec_dt] += r.rec_value
    want = set()
    for (feed, name, day), value in counts.items():
        before = [counts.get((feed, name, day - dt.timedelta(i))) for i in range(3, 10)]
        if None not in before and value > statistics.mean(before) + 3 * statistics.stdev(before):
            want.add((feed, name, day))
    assert {(r.feed_id, r.rec_territory, r.rec_dt) for r in outlook.outbreak_signals(polls).collect()} == want


def test_nowcast(spark):
    days = [dt.date(2020, 3, 1) + dt.timedelta(i) for i in range(3)]
    at = [dt.datetime(2020, 3, d, 20) for d in (1, 2, 3)]
    grids = [grid(days[:1], A=[4], B=[0]), grid(days[:2], A=[6, 10], B=[2, 0]), grid(days, A=[9, 15, 8], B=[3, 1, 0])]
    rows = [("f", ts, "daily", g, ts) for ts, g in zip(at, grids)] + [("g", at[0], "daily", grids[0], at[0])]
    found = {(r.feed_id, r.rec_dt.day, r.rec_territory): (r.delay_days, r.expected) for r in outlook.nowcast(spark.createDataFrame(rows, LANDED_POLL)).collect()}
    first, second = (6 + 2 + 15 + 1) / (4 + 0 + 10 + 0), (9 + 3) / (6 + 2)
    want = {
        ("f", 1, "A"): (2, 9), ("f", 1, "B"): (2, 3), ("f", 2, "A"): (1, 15 * second), ("f", 2, "B"): (1, second),
        ("f", 3, "A"): (0, 8 * first * second), ("f", 3, "B"): (0, 0), ("g", 1, "A"): (0, 4), ("g", 1, "B"): (0, 0),
    }
    assert found.keys() == want.keys() and all(found[k] == (want[k][0], pytest.approx(want[k][1])) for k in want)


def replayed(series, log, due):
    """Logged, released and missed per feed when a key alerts again only if ``due(time since its last alert)``."""
    marks, largest, by_poll, out = {}, {}, defaultdict(list), defaultdict(lambda: [0, 0, 0])
    for r in log:
        top, last = marks.get((r.feed_id, r.rec_dt, r.rec_territory), (None, r.ts))
        top = r.rec_value if top is None else top if r.rec_value is None else max(top, r.rec_value)
        marks[r.feed_id, r.rec_dt, r.rec_territory] = (top, max(last, r.ts))
    for r in series:
        if r.rec_value > 0 and r.rec_dt == r.poll_ts.date():
            by_poll[r.poll_ts, r.feed_id].append(((r.feed_id, r.rec_dt, r.rec_territory), r.rec_value))
    for (ts, feed), rows in sorted(by_poll.items()):
        logged = []
        for key, value in rows:
            largest[key] = max(value, largest.get(key, value))
            top, last = marks.get(key, (None, None))
            if top is None or (value > top and due(ts - last)):
                logged.append((key, value))
        for key, value in logged:
            top, last = marks.get(key, (None, ts))
            marks[key] = (value if top is None else max(top, value), max(last, ts))
        out[feed][0] += len(logged)
        out[feed][1] += len(logged) if len(logged) <= 10 else 0
    for key, value in largest.items():
        top = marks.get(key, (None,))[0]
        out[key[0]][2] += top is None or value > top
    return out


def test_rules_equal_a_replay_poll_by_poll(spark, tables):
    polls, log = landed(spark, tables), src.read_table(spark, tables, "alert_log")
    series, seed = daily.daily_series(polls).collect(), log.collect()
    feeds = {r.feed_id for r in src.successful(polls, "daily").select("feed_id").distinct().collect()}
    want = {}
    for rule, due in {"within": lambda age: age < HOUR, "after": lambda age: age >= HOUR, "any": lambda age: True}.items():
        counts = replayed(series, seed, due)
        want |= {(feed, rule): tuple(counts[feed]) for feed in feeds}
    got = catalog.alert_rule_backtest(spark, tables).collect()
    assert len(got) == len(want) and {(r.feed_id, r.rule): (r.logged, r.released, r.missed) for r in got} == want


def test_a_cooldown_forgets_rises_that_come_too_early(spark):
    day = dt.date(2020, 3, 1)
    at = [dt.datetime(2020, 3, 1, 9, 0), dt.datetime(2020, 3, 1, 9, 30), dt.datetime(2020, 3, 1, 10, 0)]
    polls = spark.createDataFrame([("f", ts, "daily", grid([day], A=[n]), ts) for ts, n in zip(at, (1, 5, 4))], LANDED_POLL)
    found = {r.rule: (r.logged, r.released, r.missed) for r in reports.alert_rule_backtest(polls, spark.createDataFrame([], ALERT_LOG)).collect()}
    assert found == {"within": (2, 2, 0), "after": (2, 2, 1), "any": (2, 2, 0)}
