"""Streams against models that take one landed poll after the other, in one batch and in several with a restart between."""

import datetime as dt
import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from sheetpulse.operators.changes import high_water
from sheetpulse.plans import catalog, daily
from sheetpulse.plans.cycle import in_order_polls, landing_order, marks_of, polled_at
from sheetpulse.sources import polls as src
from sheetpulse.streaming.polling import run_until_caught_up


def rows_of(df):
    return sorted(map(str, df.collect()))


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory):
    """The landed polls in three files, in landing order."""
    folder = tmp_path_factory.mktemp("landed")
    table = src.read_polls(spark, src.table_path(sf001, "sheet_polls"))
    cuts = table.select(F.percentile(F.unix_micros("landed_ts"), F.array(F.lit(0.3), F.lit(0.7)))).first()[0]
    part = F.when(F.unix_micros("landed_ts") < cuts[0], 0).when(F.unix_micros("landed_ts") < cuts[1], 1).otherwise(2)
    for i in range(3):
        table.filter(part == i).coalesce(1).write.parquet(str(folder / str(i)))
        (file,) = (folder / str(i)).glob("part-*")
        file.rename(folder / f"{i}.parquet")
        os.utime(folder / f"{i}.parquet", (time.time() + i - 100,) * 2)
    return table, str(folder / "[0-9].parquet")


@pytest.fixture(scope="module")
def stores(spark, sf001, landed):
    """State after one batch, and after a batch per file with a stop after the first."""
    out = {}
    for name, steps in (("one", [(landed[1], None)]), ("many", [(landed[1].replace("[0-9]", "[0]"), 1), (landed[1], 1)])):
        store = catalog._seeded_store(spark, sf001, f"stream-{name}")
        for pattern, files in steps:
            run_until_caught_up(spark, pattern, store, catalog._dimensions(spark, sf001), f"{store.root}/_checkpoint", files)
        out[name] = store
    return out


def first_values(rows, order, keys):
    """Time of the first poll in ``order`` that shows each tuple."""
    first = {}
    for r in rows:
        key = tuple(r[k] for k in keys)
        first[key] = min(first.get(key, (order(r), r.poll_ts)), (order(r), r.poll_ts))
    return {key: ts for key, (_, ts) in first.items()}


@pytest.mark.parametrize("table", ["outbox", "alert_log", "latest_daily", "latest_summary"])
def test_batches_and_restarts_leave_the_same_tables(stores, table):
    one, many = (sorted(map(str, store.read(table).drop("batch_id", "id").collect())) for store in stores.values())
    assert one == many and one


def test_a_batch_reads_the_marks_of_its_own_days_only(stores):
    for store in stores.values():
        marks = store.read("alert_marks")
        assert rows_of(high_water(marks)) == rows_of(high_water(store.read("alert_log")))
    polls = marks.sparkSession.createDataFrame([("daily", dt.datetime(2024, 3, 4, h)) for h in (1, 23)], "tab string, poll_ts timestamp")
    met = marks_of(polls, marks)
    assert {r.rec_dt for r in met.select("rec_dt").distinct().collect()} <= {dt.date(2024, 3, 4)}
    assert "PartitionFilters: [isnotnull(rec_dt" in met._jdf.queryExecution().executedPlan().toString()


def test_grids_stay_in_the_files_they_landed_in(spark, sf001, landed):
    store = catalog._seeded_store(spark, sf001, "stream-places")
    copies = lambda: {*glob.glob(f"{spark.sparkContext.getCheckpointDir().removeprefix('file:')}/rdd-*")}
    before = copies()
    run_until_caught_up(spark, landed[1].replace("[0-9]", "[0]"), store, catalog._dimensions(spark, sf001), f"{store.root}/_checkpoint")
    assert store.read("handled_polls").count() and copies() == before


def test_polls_are_ordered_by_landing_and_keep_their_time(spark):
    at = lambda h: h if h is None else dt.datetime(1970, 1, 1) + dt.timedelta(hours=h, microseconds=1)
    pairs = [(None, 7), (-9, 5), (-1, -3), (1, -2), (1, 2), (2, -5)]
    polls = spark.createDataFrame([(at(a), at(b)) for a, b in reversed(pairs)], "landed_ts timestamp, poll_ts timestamp")
    order = landing_order(F.col("landed_ts"), F.col("poll_ts"))
    assert [r[0] for r in polls.orderBy(order).select(polled_at(order)).collect()] == [at(b) for _, b in pairs]


def test_lateness_is_the_same_within_and_across_days(spark):
    # Hours since the first of the month: when each poll landed, and when it was taken.
    landed = [(1, 1), (2, 0), (3, 3), (3, 2), (25, 2), (26, 20), (50, 19), (51, 21), (51, 22), (None, 0)]
    at = lambda h: h if h is None else dt.datetime(2024, 3, 1) + dt.timedelta(hours=h)
    polls = spark.createDataFrame([("f", "daily", at(t), at(h)) for h, t in landed], "feed_id string, tab string, poll_ts timestamp, landed_ts timestamp")
    handled = spark.createDataFrame([("f", "daily", at(1), True)], "feed_id string, tab string, poll_ts timestamp, ok boolean")
    want, newest = [], 1
    for _, taken in sorted(landed, key=lambda p: (p[0] or 0, p[1])):
        want += [at(taken)] if taken >= newest else []
        newest = max(newest, taken)
    assert sorted(r.poll_ts for r in in_order_polls(polls, handled).collect()) == sorted(want)
