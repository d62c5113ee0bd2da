"""One polling cycle over a batch of landed responses, with all its writes.

``process_landings`` is what a polling job does with whatever landed since
its last run, whether that is each feed's newest poll (``run_poll_cycle``) or
a streaming micro-batch holding many polls per feed. Within a batch, polls
are handled as if one at a time in landing order:

- a repeated landing of a poll already handled changes nothing;
- every successful poll, late or not, adds never-seen tuples to the histories;
- a poll older than one already handled for its feed and tab is late: it
  neither replaces the snapshot nor detects changes;
- the other daily polls are replayed in time order against the alert log
  (``replay_alerts``); every detected change is logged before the guard;
  released ones get totals, are rendered and routed to the outbox;
- each feed's newest poll replaces its snapshot.

Every write is a batch partition (or a snapshot's free slot), so a retried batch rewrites exactly what it wrote before. Results that are read
from a table and written back to it are stored elsewhere first.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetpulse.operators.changes import attach_totals
from sheetpulse.operators.replay import replay_alerts
from sheetpulse.operators.revisions import DAILY_TUPLE, SUMMARY_TUPLE, daily_revisions, earlier_summary_revisions, ingest_stamp
from sheetpulse.plans import alerts
from sheetpulse.plans.daily import DAILY, distinct_series, polls_of, rejects_from, series_from, totals_from
from sheetpulse.plans.summary import SUMMARY, summary_from
from sheetpulse.schemas import DAILY_KEY, LANDING_KEY
from sheetpulse.sources.polls import listed, new_landings, newest_successful, utc_date
from sheetpulse.sources.state import StateStore, stored

#: Polls that landed at an unknown time count as the earliest.
NO_DAY = dt.date(1900, 1, 1)
#: Microseconds, more than lie between any two polls.
SPAN = 10**18


@dataclass
class Dimensions:
    """Configuration tables a cycle reads: feeds, country aliases, delivery channels."""

    feeds: DataFrame
    aliases: DataFrame
    channels: DataFrame


def landing_order(landed_ts: Column, poll_ts: Column) -> Column:
    """A number that orders polls by when they landed and then by their time, which ``polled_at`` reads from it.

    The smallest per sheet row is found in a hash table, while a struct would need all rows sorted.
    """
    micros = lambda ts: F.unix_micros(ts).cast("decimal(19,0)")
    landed = F.coalesce(micros(landed_ts), F.lit(-SPAN // 10).cast("decimal(19,0)"))
    return (landed * F.lit(SPAN).cast("decimal(19,0)") + micros(poll_ts) + F.lit(SPAN // 2)).cast("decimal(38,0)")


def polled_at(order: Column) -> Column:
    """The poll's time in a number from ``landing_order``."""
    return F.timestamp_micros(F.pmod(order, F.lit(SPAN).cast("decimal(19,0)")).cast("long") - F.lit(SPAN // 2))


def alert_marks(log: DataFrame, *batch: str) -> DataFrame:
    """Per key (and batch), the largest value and latest time in a log; detection finds the same in them as in the log."""
    marks = log.groupBy(*DAILY_KEY, *batch).agg(F.max("ts").alias("ts"), F.max("rec_value").alias("rec_value"))
    return marks.hint("rebalance", "rec_dt")


def marks_of(polls: DataFrame, marks: DataFrame) -> DataFrame:
    """The marks that daily ``polls`` can meet: those dated on their own days, whose partitions alone are read."""
    day = utc_date(F.col("poll_ts"))
    first, last = polls.filter(F.col("tab") == DAILY).agg(F.min(day), F.max(day)).first()
    return marks.filter(F.col("rec_dt").between(first, last))


def create_state(store: StateStore, seeds: dict[str, DataFrame] | None = None) -> None:
    """Create the state tables that are absent, from ``seeds`` where given; the alert marks are taken from the log."""
    store.create_missing(seeds)
    store.create_missing({"alert_marks": alert_marks(store.read("alert_log"), "batch_id")}, ["alert_marks"])


def in_order_polls(fresh_ok: DataFrame, handled: DataFrame) -> DataFrame:
    """Poll keys of successful fresh polls that are not late, in landing order.

    A poll is late when an earlier-landed poll of the same feed and tab (in
    this batch or a previous one) has a larger poll time. That running maximum
    is taken over days first and then within each day, so that no task holds
    all polls of a feed.
    """
    prev = handled.filter("ok").groupBy("feed_id", "tab").agg(F.max("poll_ts").alias("prev_max"))
    keys = fresh_ok.select(*LANDING_KEY, "landed_ts", F.coalesce(utc_date(F.col("landed_ts")), F.lit(NO_DAY)).alias("day"))
    earlier = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    days = keys.groupBy("feed_id", "tab", "day").agg(F.max("poll_ts").alias("day_max")).join(prev, ["feed_id", "tab"], "left")
    before = F.greatest("prev_max", F.max("day_max").over(earlier("day").partitionBy("feed_id", "tab")))
    keys = keys.join(days.select("feed_id", "tab", "day", before.alias("max_before")), ["feed_id", "tab", "day"])
    seen_max = F.greatest("max_before", F.max("poll_ts").over(earlier("landed_ts", "poll_ts").partitionBy("feed_id", "tab", "day")))
    keys = keys.withColumn("late", seen_max.isNotNull() & (F.col("poll_ts") < seen_max))
    return keys.filter(~F.col("late")).select(*LANDING_KEY)


def process_landings(landings: DataFrame, batch_id: int, store: StateStore, dims: Dimensions) -> None:
    """Handle one batch of landed responses and write every state table.

    Grids stay in the files they landed in: which of them a step reads is told by short stored lists.
    """
    handled = store.read("handled_polls", before_batch=batch_id)
    fresh, keys = new_landings(landings, handled)
    ok = fresh.filter(F.col("values").isNotNull())
    ordered = stored(in_order_polls(keys.filter("ok"), handled), "polls-in-order")

    # Histories take every successful poll, late ones included.
    daily_all = ok.filter(F.col("tab") == DAILY)
    summary_all = ok.filter(F.col("tab") == SUMMARY)
    # A daily value is dated by the poll that landed first with it, so what is written never has to change.
    landed = daily_all.withColumn("poll_ts", landing_order(F.col("landed_ts"), F.col("poll_ts")))
    new_daily = daily_revisions(distinct_series(landed), store.read("daily_history", before_batch=batch_id)).withColumn("ts", polled_at(F.col("ts")))
    store.append("daily_history", stored(ingest_stamp(new_daily, DAILY_TUPLE), "new-daily-history"), batch_id)
    new_summary = earlier_summary_revisions(summary_from(summary_all), store.read("summary_history", before_batch=batch_id))
    store.append("summary_history", stored(ingest_stamp(new_summary, SUMMARY_TUPLE), "new-summary-history"), batch_id)
    store.append("header_rejects", rejects_from(daily_all), batch_id)

    # Detection replays the in-order daily polls against the log so far.
    late = keys.filter("ok").join(ordered, LANDING_KEY, "left_anti")
    daily_ok = listed(daily_all, late, keep=False)
    candidates = series_from(daily_ok, today_only=True)
    logged = stored(replay_alerts(candidates, marks_of(ordered, store.read("alert_marks", before_batch=batch_id))), "logged-changes")
    store.append("alert_marks", alert_marks(logged), batch_id)
    store.append("alert_log", ingest_stamp(logged, ["feed_id", "rec_dt", "rec_territory", "rec_value"]), batch_id)

    released = logged.filter("released").withColumnRenamed("ts", "poll_ts")
    totals = totals_from(polls_of(daily_ok, released))
    rendered = alerts.render(attach_totals(released, totals), dims.aliases)
    outbox = alerts.route(alerts.envelope(rendered, dims.feeds), dims.channels)
    store.append("outbox", outbox, batch_id)

    # Each feed's newest in-order poll replaces its snapshot.
    newest = ordered.groupBy("feed_id", "tab").agg(F.max("poll_ts").alias("poll_ts"))
    newest_daily = newest.filter(F.col("tab") == DAILY)
    newest_summary = newest.filter(F.col("tab") == SUMMARY)
    store.replace_snapshot("latest_daily", series_from(polls_of(daily_ok, newest_daily)), newest_daily, batch_id)
    store.replace_snapshot("latest_summary", summary_from(polls_of(summary_all, newest_summary)), newest_summary, batch_id)

    store.append("handled_polls", keys.select(*LANDING_KEY, "ok"), batch_id)


def run_poll_cycle(
    spark: SparkSession,
    polls: DataFrame,
    store: StateStore,
    dims: Dimensions,
    batch_id: int = 0,
) -> DataFrame:
    """One cycle over each feed's newest daily and summary poll; returns its outbox rows."""
    create_state(store)
    newest = newest_successful(polls, DAILY).unionByName(newest_successful(polls, SUMMARY))
    process_landings(newest, batch_id, store, dims)
    return store.read("outbox").filter(F.col("batch_id") == batch_id).drop("batch_id")
