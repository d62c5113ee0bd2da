"""Golden grids: a small daily sheet and summary sheet cleaned and alerted end to end.

The sheets, territories and counts are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sheetpulse.operators import grid
from sheetpulse.plans import catalog
from sheetpulse.plans import daily, summary
from sheetpulse.schemas import ALERT_LOG, LANDED_POLL

POLL_TS = dt.datetime(2020, 3, 17, 10, 0)
GRID = [
    ["title"], [], ["", "note"],
    ["", "Territory", "3/15/2020", "3/16/2020", "3/17/2020"],
    ["", "Germany", "1,000", "+232", "2"],
    ["", "Hong Kong", "", " ", "1"],
    ["", "Mordor", "n/a", "0", "5"],
    ["", "Côte d'Ivoire", "6", "-2", "+1"],
    ["", "Italy", "7"],
    ["", "", "9", "9", "9"],
    [],
]
ALIASES = [("germany", "DE"), ("hongkong", "HK"), ("côtedivoire", "CI"), ("italy", "IT")]


def _polls(spark, grids, tab="daily", ts=POLL_TS):
    rows = [("feed", ts, tab, g, ts) for g in grids]
    return spark.createDataFrame(rows, LANDED_POLL)


def test_daily_grid_cleans_to_fifteen_rows(spark):
    series = daily.daily_series(_polls(spark, [GRID])).collect()
    got = sorted((r.rec_territory, r.rec_dt.day, r.rec_value) for r in series)
    want = sorted(
        (t, d, Decimal(v))
        for t, vals in [
            ("Germany", (1000, 232, 2)), ("Hong Kong", (0, 0, 1)), ("Mordor", (0, 0, 5)),
            ("Côte d'Ivoire", (6, -2, 1)), ("Italy", (7, 0, 0)),
        ]
        for d, v in zip((15, 16, 17), vals)
    )
    assert got == want


def test_column_beyond_window_is_ignored(spark):
    header = ["", "Territory"] + [f"1/{d}/2020" for d in range(1, 32)] + [f"2/{d}/2020" for d in range(1, 30)] + [
        f"3/{d}/2020" for d in range(1, 18)
    ]
    body = ["", "Germany"] + ["1"] * (len(header) - 2)
    grid = [["t"], [], [], header, body]
    cut = daily.daily_series(_polls(spark, [grid])).agg(F.count("*"), F.max("rec_dt")).first()
    assert cut[0] == 65
    wide = daily.daily_series(_polls(spark, [grid]), width=None).agg(F.count("*"), F.max("rec_dt")).first()
    assert wide[0] == len(header) - 2 and wide[1] == dt.date(2020, 3, 17)


def test_junk_header_goes_to_rejects(spark):
    grid = [list(r) for r in GRID]
    grid[3] = ["", "Territory", "3/15/2020", "junk", "3/17/2020"]
    polls = _polls(spark, [grid])
    series = daily.daily_series(polls)
    assert series.filter(F.col("rec_dt") == dt.date(2020, 3, 16)).count() == 0
    rejects = daily.rejects_from(daily.daily_polls(polls)).collect()
    assert [(r.column_idx, r.label, r.lost_rows) for r in rejects] == [(3, "junk", 5)]


def test_failed_poll_changes_nothing(spark):
    polls = _polls(spark, [None])
    assert daily.daily_series(polls).count() == 0
    assert daily.latest_daily_snapshot(polls).count() == 0


def test_repeated_landing_counts_once(spark):
    polls = _polls(spark, [GRID, GRID])
    assert daily.daily_series(polls).count() == 15
    assert daily.totals_from(daily.daily_polls(polls)).filter("rec_territory = 'Germany'").first().total == 1234


def _summary_row(territory, cases, deaths, recovered, severe, tested, active, width=25):
    row = ["x"] * width
    for pos, val in zip((2, 4, 8, 13, 17, 21, 24), (territory, cases, deaths, recovered, severe, tested, active)):
        if pos < width:
            row[pos] = val
    return row


@pytest.mark.parametrize("blank", ["", " ", "0"])
def test_summary_grid(spark, blank):
    grid = [["t"], [], [],
            _summary_row("Germany", "1,234", "12", "100", "3", "50,000", "1,122"),
            _summary_row("Hong Kong", "+5", "", " ", "n/a", "1.5", "-1"),
            _summary_row("Italy", "7", "", "", "", "", "", width=5),
            _summary_row(blank, "9", "9", "9", "9", "9", "9"),
            ["a", "b"]]
    rows = summary.summary_table(_polls(spark, [grid], tab="summary")).collect()
    got = {r.rec_territory: tuple(float(getattr(r, m)) for m in ("cases", "deaths", "recovered", "severe", "tested", "active")) for r in rows}
    assert got == {
        "Germany": (1234, 12, 100, 3, 50000, 1122),
        "Hong Kong": (5, 0, 0, 0, 1.5, -1),
        "Italy": (7, 0, 0, 0, 0, 0),
    }


def test_fingerprints_tell_nulls_and_borders_of_cells_apart(spark):
    cells = [[], None, [None], [""], ["a", "b"], ["ab"], ["a", None, "b"], ["a", "b", None], ['a","b']]
    rows = spark.createDataFrame([(c,) for c in cells * 2], "cells array<string>")
    assert rows.select(grid.fingerprint("cells")).distinct().count() == len(cells)


def test_unpivoting_is_compiled(spark, sf001):
    plan = catalog.fill_blanks(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "posexplode(header" in plan and "inline(" not in plan
