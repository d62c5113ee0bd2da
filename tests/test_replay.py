"""Replay of change detection: a hand-derived poll sequence and a brute-force model.

The brute-force model polls one poll at a time in Python, exactly as a
polling job would, and must agree with the windowed closed form.
"""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal

from sheetpulse.operators.replay import muted_rises, replay_alerts
from sheetpulse.plans import catalog, daily
from sheetpulse.schemas import ALERT_LOG, DAILY_SNAPSHOT
from sheetpulse.sources import polls as src

DAY = dt.date(2020, 3, 17)


def _t(h, m):
    return dt.datetime(2020, 3, 17, h, m)


# (poll time, value, logged?) for one key on 2020-03-17.
SEQUENCE = [
    (_t(9, 0), 0, False),     # not positive
    (_t(10, 0), 2, True),     # first positive value
    (_t(10, 10), 2, False),   # unchanged
    (_t(10, 20), 5, True),    # rose within the hour
    (_t(10, 30), 3, False),   # fell
    (_t(10, 40), 5, False),   # not above the mark
    (_t(11, 19), 6, True),    # 59 minutes after the last alert
    (_t(12, 19), 8, False),   # exactly one hour after it: muted
    (_t(12, 20), 9, False),   # still muted
    (dt.datetime(2020, 3, 18, 0, 5), 12, False),  # no longer that day
]


def test_hand_derived_sequence(spark):
    rows = [("f", ts, DAY, "Germany", Decimal(v)) for ts, v, _ in SEQUENCE]
    series = spark.createDataFrame(rows, DAILY_SNAPSHOT)
    log = spark.createDataFrame([], ALERT_LOG)
    got = sorted((r.ts, int(r.rec_value)) for r in replay_alerts(series, log).collect())
    assert got == [(ts, v) for ts, v, logged in SEQUENCE if logged]
    muted = sorted((r.poll_ts, int(r.rec_value), r.last_ts, int(r.max_value)) for r in muted_rises(series, log).collect())
    assert muted == [(_t(12, 19), 8, _t(11, 19), 6), (_t(12, 20), 9, _t(11, 19), 6)]


def test_burst_guard_boundary(spark):
    log = spark.createDataFrame([], ALERT_LOG)
    for n, released in ((10, True), (11, False)):
        rows = [("f", _t(10, 0), DAY, f"T{i}", Decimal(1)) for i in range(n)]
        out = replay_alerts(spark.createDataFrame(rows, DAILY_SNAPSHOT), log).collect()
        assert len(out) == n and all(r.released is released for r in out)


def test_seeded_log_and_duplicate_rows(spark):
    # The seed logged 3 at 09:30; a repeated row of the same poll is judged on its own.
    log = spark.createDataFrame([(1, "f", _t(9, 30), DAY, "A", Decimal(3)), (2, "f", _t(9, 0), DAY, "A", None)], ALERT_LOG)
    rows = [("f", _t(10, 0), DAY, "A", Decimal(4)), ("f", _t(10, 0), DAY, "A", Decimal(2)),
            ("f", _t(10, 0), DAY, "A", Decimal(4)), ("f", _t(11, 0), DAY, "A", Decimal(5))]
    out = sorted((r.ts, int(r.rec_value)) for r in replay_alerts(spark.createDataFrame(rows, DAILY_SNAPSHOT), log).collect())
    assert out == [(_t(10, 0), 4), (_t(10, 0), 4)]


def _brute_force(series_rows, log_rows, window=dt.timedelta(hours=1), limit=10):
    state = {}
    for r in log_rows:
        k = (r.feed_id, r.rec_dt, r.rec_territory)
        m, a = state.get(k, (None, None))
        if r.rec_value is not None:
            m = r.rec_value if m is None else max(m, r.rec_value)
        state[k] = (m, r.ts if a is None else max(a, r.ts))
    by_poll = defaultdict(list)
    for r in series_rows:
        by_poll[(r.feed_id, r.poll_ts)].append(r)
    logged_all, muted_all = Counter(), Counter()
    for feed, ts in sorted(by_poll):
        logged = []
        for r in by_poll[(feed, ts)]:
            if r.rec_value <= 0 or r.rec_dt != ts.date():
                continue
            m, a = state.get((feed, r.rec_dt, r.rec_territory), (None, None))
            if m is None or (m < r.rec_value and a > ts - window):
                logged.append(r)
            elif m < r.rec_value:
                muted_all[(feed, ts, r.rec_dt, r.rec_territory, r.rec_value, a, m)] += 1
        for r in logged:
            k = (feed, r.rec_dt, r.rec_territory)
            m, _ = state.get(k, (None, None))
            state[k] = (r.rec_value if m is None else max(m, r.rec_value), ts)
        for r in logged:
            logged_all[(feed, ts, r.rec_dt, r.rec_territory, r.rec_value, len(logged) <= limit)] += 1
    return logged_all, muted_all


def _check_against_brute_force(spark, tables):
    polls = src.read_polls(spark, src.table_path(tables, "sheet_polls"))
    series = daily.series_from(daily.daily_polls(polls)).filter("rec_value > 0").collect()
    log = src.read_table(spark, tables, "alert_log").collect()
    want_logged, want_muted = _brute_force(series, log)
    assert sum(want_logged.values()) > 0
    assert Counter(tuple(r) for r in catalog.alert_replay(spark, tables).collect()) == want_logged
    assert Counter(tuple(r) for r in catalog.muted_rises(spark, tables).collect()) == want_muted


def test_replay_equals_brute_force_small(spark, sf001):
    _check_against_brute_force(spark, sf001)


def test_replay_equals_brute_force_odd(spark, odd):
    _check_against_brute_force(spark, odd)
