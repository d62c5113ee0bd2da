"""Cell parsing rules and a brute-force cleaner checked against the Spark pipeline."""

import datetime as dt
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from pyspark.sql import functions as F

from sheetpulse.functions.parsing import fill_blank, parse_daily_count, parse_label_date, parse_summary_count
from sheetpulse.plans import daily, summary
from sheetpulse.sources import polls as src

DAILY_NUMBER = re.compile(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?")
SUMMARY_NUMBER = re.compile(r"[-+]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
LIMIT = Decimal(10) ** 32
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _number(text, shape):
    t = text.strip(" \t\n\r\f\v")
    if not shape.fullmatch(t):
        return Decimal(0)
    try:
        v = Decimal(t).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return Decimal(0)
    return v if abs(v) < LIMIT else Decimal(0)


def py_daily_count(cell):
    if cell is None:
        return Decimal(0)
    return _number(cell.replace("+", "").replace(",", ""), DAILY_NUMBER)


def py_summary_count(cell):
    if cell is None or cell.strip() == "":
        return Decimal(0)
    return _number(cell.replace(",", ""), SUMMARY_NUMBER)


def py_date(label):
    tries = [
        (r"(\d{1,2})/(\d{1,2})/(\d{4})", lambda m: (int(m[3]), int(m[1]), int(m[2]))),
        (r"(\d{4})-(\d{1,2})-(\d{1,2})", lambda m: (int(m[1]), int(m[2]), int(m[3]))),
        (r"(\d{1,2})/(\d{1,2})/(\d{2})", lambda m: (2000 + int(m[3]), int(m[1]), int(m[2]))),
        (r"([A-Za-z]{3}) (\d{1,2}), (\d{4})", lambda m: (int(m[3]), [x.lower() for x in MONTHS].index(m[1].lower()) + 1, int(m[2])) if m[1].lower() in [x.lower() for x in MONTHS] else None),
    ]
    for pattern, build in tries:
        m = re.fullmatch(pattern, label or "")
        if m:
            ymd = build(m)
            try:
                return dt.date(*ymd) if ymd else None
            except ValueError:
                continue
    return None


def test_parsing_edge_cases(spark):
    cells = ["+1,234", "-2", "2.5", "n/a", "", " 12 ", "1e3", "1.2345675", "１２", "12 (revised)", "1.2.3", "NaN",
             " ", "\t", "5.", ".5", "1e40", None, "+5", "1+2"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    out = df.select(
        "c", parse_daily_count(fill_blank(F.col("c"))).alias("d"), parse_summary_count(F.col("c")).alias("s")
    ).collect()
    for r in out:
        assert r.d == py_daily_count(r.c), r.c
        assert r.s == py_summary_count(r.c), r.c
    labels = ["3/5/2024", "03/05/2024", "2/30/2024", "2024-03-05", "3/5/24", "Mar 5, 2024", " 3/5/2024", "junk", "", "13/1/2024"]
    got = spark.createDataFrame([(x,) for x in labels], "l string").select("l", parse_label_date(F.col("l")).alias("d")).collect()
    for r in got:
        assert r.d == py_date(r.l), r.l


def _py_series(polls):
    seen, out = set(), Counter()
    for p in polls:
        key = (p.feed_id, p.poll_ts)
        if p.values is None or key in seen or len(p.values) < 4:
            continue
        seen.add(key)
        header = p.values[3][1:67]
        for row in p.values[4:]:
            w = row[1:67]
            territory = w[0] if w else None
            if territory is None or territory == "":
                continue
            for j in range(1, len(header)):
                d = py_date(header[j])
                if d is None:
                    continue
                cell = w[j] if j < len(w) else None
                out[(p.feed_id, p.poll_ts, d, territory, py_daily_count(cell))] += 1
    return out


def _py_summary(polls):
    seen, out = set(), Counter()
    for p in polls:
        key = (p.feed_id, p.poll_ts)
        if p.values is None or key in seen:
            continue
        seen.add(key)
        for row in p.values[3:]:
            cells = [row[i] if i < len(row) else None for i in (2, 4, 8, 13, 17, 21, 24)]
            t = cells[0]
            if t is None or t.strip() == "" or t == "0":
                continue
            out[(p.feed_id, p.poll_ts, t, *[py_summary_count(c) for c in cells[1:]])] += 1
    return out


def _check(spark, tables):
    polls = src.read_polls(spark, src.table_path(tables, "sheet_polls"))
    landed = polls.collect()
    daily_rows = [p for p in landed if p.tab == "daily"]
    got = Counter(tuple(r) for r in daily.daily_series(polls).collect())
    assert got == _py_series(daily_rows)
    summary_rows = [p for p in landed if p.tab == "summary"]
    got_s = Counter(tuple(r) for r in summary.summary_table(polls).collect())
    assert got_s == _py_summary(summary_rows)


def test_cleaning_matches_brute_force_small(spark, sf001):
    _check(spark, sf001)


def test_cleaning_matches_brute_force_odd(spark, odd):
    _check(spark, odd)
