"""Operational reports over landed polls, snapshots and the alert history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetpulse.functions.parsing import parse_label_date
from sheetpulse.functions.text import letters_key, truncate_count
from sheetpulse.operators.changes import high_water, positive_today
from sheetpulse.operators.countries import with_country_code
from sheetpulse.operators.grid import (
    DAILY_FIRST_COL,
    DAILY_SKIP_ROWS,
    DAILY_WIDTH,
    body_rows,
    has_territory,
    series_entries,
    with_header,
)
from sheetpulse.operators.replay import cooldown_alerts, replay_alerts
from sheetpulse.operators.revisions import DAILY_TUPLE, first_seen
from sheetpulse.plans.daily import DAILY, daily_polls, polls_of, series_from
from sheetpulse.schemas import DAILY_KEY, LANDING_KEY, MEASURES, NUM
from sheetpulse.sources.polls import newest_successful, successful, utc_date
from sheetpulse.sources.state import stored


def feed_poll_health(polls: DataFrame) -> DataFrame:
    """Per feed and tab: polls landed, failed, landed twice, landed late, time range.

    First a key-only aggregate per poll, then per feed and tab; the payload is
    only tested for null and never shuffled.
    """
    per_poll = polls.groupBy(*LANDING_KEY).agg(
        F.count(F.lit(1)).alias("landings"),
        F.max(F.col("values").isNull()).alias("failed"),
        F.max((F.unix_micros("landed_ts") - F.unix_micros("poll_ts")) > F.lit(3_600_000_000)).alias("late"),
    )
    return per_poll.groupBy("feed_id", "tab").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(F.col("failed"), 1)).alias("failed"),
        (F.sum("landings") - F.count(F.lit(1))).alias("repeated"),
        F.count(F.when(F.col("late"), 1)).alias("late"),
        F.min("poll_ts").alias("first_poll_ts"),
        F.max("poll_ts").alias("last_poll_ts"),
    )


def duplicate_landings(polls: DataFrame) -> DataFrame:
    """Polls whose response landed more than once, and whether the copies are identical.

    Copies are compared through a 64-bit hash of every column, so only keys
    and hashes are shuffled. Grids are hashed as JSON, which tells rows from cells.
    """
    hashed = polls.select(
        *LANDING_KEY, F.xxhash64(*LANDING_KEY, F.to_json(F.struct("values")), "landed_ts").alias("h")
    )
    return (
        hashed.groupBy(*LANDING_KEY)
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("h").alias("variants"))
        .filter("copies > 1")
        .select(*LANDING_KEY, "copies", (F.col("variants") == 1).alias("identical"))
    )


def poll_gap_quantiles(polls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of the gaps between consecutive polls.

    The ordering window is over one feed's distinct poll instants (key
    columns only); the quantiles are mergeable sketches, not sorted lists.
    """
    distinct = polls.select("feed_id", "tab", "poll_ts").distinct()
    w = Window.partitionBy("feed_id", "tab").orderBy("poll_ts")
    gaps = distinct.withColumn(
        "gap", (F.unix_micros("poll_ts") - F.unix_micros(F.lag("poll_ts").over(w))) / F.lit(1_000_000.0)
    ).filter(F.col("gap").isNotNull())
    return gaps.groupBy("feed_id", "tab").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.percentile_approx("gap", 0.5, accuracy).cast("double").alias("p50"),
        F.percentile_approx("gap", 0.95, accuracy).cast("double").alias("p95"),
    )


def stale_feeds(polls: DataFrame, feeds: DataFrame) -> DataFrame:
    """Registered feeds whose newest successful daily poll lags by over three intervals.

    "Now" is the newest poll instant seen anywhere.
    """
    now = polls.agg(F.max(F.unix_micros("poll_ts"))).scalar()
    last_ok = (
        polls.filter((F.col("tab") == "daily") & F.col("values").isNotNull())
        .groupBy("feed_id")
        .agg(F.max("poll_ts").alias("last_ok"))
    )
    lag_micros = now - F.unix_micros("last_ok")
    joined = feeds.select("feed_id", "poll_interval_sec").join(last_ok, "feed_id", "left")
    return joined.filter(
        F.col("last_ok").isNull() | (lag_micros > F.col("poll_interval_sec").cast("long") * F.lit(3_000_000))
    ).select(
        "feed_id", "last_ok", "poll_interval_sec", F.floor(lag_micros / F.lit(1_000_000)).cast("long").alias("lag_sec")
    )


def consecutive_changes(polls: DataFrame) -> DataFrame:
    """Per consecutive pair of a feed's distinct successful daily polls, keys whose value changed.

    A territory's sheet rows are compared with those of its previous poll as
    text, in one window. Consecutive polls are mostly equal, so few cells are
    left to be parsed, summed per key and compared.
    """
    order = (
        successful(polls, DAILY).select("feed_id", "poll_ts").distinct()
        .withColumn("prev_ts", F.lag("poll_ts").over(Window.partitionBy("feed_id").orderBy("poll_ts")))
    )
    territory = ["feed_id", "rec_territory"]
    by_time = Window.partitionBy(*territory).orderBy("poll_ts")
    changed = (
        body_rows(with_header(daily_polls(polls)))
        .withColumn("rec_territory", F.get("cells", F.lit(0))).filter(has_territory(F.col("rec_territory")))
        .repartition(*territory)
        .groupBy(*territory, "poll_ts").agg(F.collect_list(F.struct("header_dt", "cells")).alias("new"))
        .withColumn("prev_ts", F.lag("poll_ts").over(by_time))
        .withColumn("old", F.lag("new").over(by_time))
        .filter("new != old")
        .join(order, ["feed_id", "poll_ts", "prev_ts"])
    )
    # Rows of the previous poll are numbered 0, those of this one 1.
    numbered = lambda rows, n: F.transform(rows, lambda r: F.struct(F.lit(n).alias("row_idx"), r["header_dt"].alias("header_dt"), r["cells"].alias("cells")))
    cells = series_entries(changed.select("feed_id", "poll_ts", F.inline(F.concat(numbered("old", 0), numbered("new", 1)))))
    value = lambda n: F.sum(F.when(F.col("row_idx") == n, F.col("rec_value")))
    return (
        cells.groupBy("feed_id", "poll_ts", "rec_dt", "rec_territory")
        .agg(value(0).alias("old_value"), value(1).alias("new_value"))
        .filter("old_value != new_value")
    )


def late_edits(polls: DataFrame) -> DataFrame:
    """Changes to dates before the poll's own day between consecutive polls."""
    return consecutive_changes(polls).filter(F.col("rec_dt") < utc_date(F.col("poll_ts")))


def downward_corrections(polls: DataFrame) -> DataFrame:
    """Keys of any date whose value fell since the feed's previous poll."""
    return consecutive_changes(polls).filter(F.col("new_value") < F.col("old_value"))


def summary_measure_deltas(table: DataFrame, polls: DataFrame) -> DataFrame:
    """Measure changes between consecutive summary polls of territories listed once in both.

    The order is that of all successful polls, so one without any usable row still parts its neighbours.
    """
    order = (
        polls.filter("tab = 'summary' and values is not null").select("feed_id", "poll_ts").distinct()
        .withColumn("prev_ts", F.lag("poll_ts").over(Window.partitionBy("feed_id").orderBy("poll_ts")))
    )
    counted = table.withColumn(
        "n", F.count(F.lit(1)).over(Window.partitionBy("feed_id", "poll_ts", "rec_territory"))
    ).filter("n = 1").drop("n")
    new = counted.join(order.filter(F.col("prev_ts").isNotNull()), ["feed_id", "poll_ts"], "inner")
    old = counted.select(
        "feed_id", F.col("poll_ts").alias("prev_ts"), "rec_territory",
        *[F.col(m).alias(f"old_{m}") for m in MEASURES],
    )
    joined = new.join(old, ["feed_id", "prev_ts", "rec_territory"], "inner")
    deltas = [(F.col(m) - F.col(f"old_{m}")).cast(table.schema[m].dataType).alias(f"d_{m}") for m in MEASURES]
    changed = F.lit(False)
    for m in MEASURES:
        changed = changed | (F.col(m) != F.col(f"old_{m}"))
    return joined.filter(changed).select("feed_id", "poll_ts", "rec_territory", *deltas)


def territory_key_collisions(names: DataFrame) -> DataFrame:
    """Letters-only keys reached from two or more distinct territory spellings."""
    keyed = names.select("rec_territory", letters_key(F.col("rec_territory")).alias("key")).filter("key != ''")
    return (
        keyed.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("rec_territory")).alias("names"))
        .filter("n_names > 1")
    )


def territory_churn(series: DataFrame, polls: DataFrame) -> DataFrame:
    """Territories that appeared in or vanished from a feed's daily grid since its previous poll.

    Consecutive polls are paired on poll keys only; each poll's distinct
    territories are then matched with the previous poll's by a full outer
    equi join on (feed, previous poll, territory).
    """
    order = (
        polls.filter((F.col("tab") == "daily") & F.col("values").isNotNull())
        .select("feed_id", "poll_ts").distinct()
        .withColumn("prev_ts", F.lag("poll_ts").over(Window.partitionBy("feed_id").orderBy("poll_ts")))
        .filter(F.col("prev_ts").isNotNull())
    )
    names = series.select("feed_id", "poll_ts", "rec_territory").distinct()
    new = names.join(order, ["feed_id", "poll_ts"], "inner").withColumn("here", F.lit(True))
    old = names.join(order.select("feed_id", F.col("prev_ts").alias("poll_ts"), F.col("poll_ts").alias("next_ts")),
                     ["feed_id", "poll_ts"], "inner").select(
        "feed_id", F.col("poll_ts").alias("prev_ts"), F.col("next_ts").alias("poll_ts"), "rec_territory",
        F.lit(True).alias("before"),
    )
    both = new.join(old, ["feed_id", "poll_ts", "prev_ts", "rec_territory"], "full")
    return both.filter(F.col("here").isNull() | F.col("before").isNull()).select(
        "feed_id", "poll_ts", "rec_territory",
        F.when(F.col("here").isNull(), F.lit("removed")).otherwise(F.lit("added")).alias("change"),
    )


def blind_feeds(polls: DataFrame) -> DataFrame:
    """Feeds whose newest daily grid has no column for the poll's own day among those that are read.

    ``column_idx`` is where that day stands beyond them, if anywhere, and
    ``last_dt`` the latest date that is read. Grids without a header have neither.
    """
    first, end = DAILY_FIRST_COL + 1, DAILY_FIRST_COL + DAILY_WIDTH
    dates = F.transform(F.get("values", F.lit(DAILY_SKIP_ROWS)), parse_label_date)
    newest = newest_successful(polls, DAILY).select("feed_id", "poll_ts", utc_date(F.col("poll_ts")).alias("today"), dates.alias("dates"))
    read = F.slice("dates", first + 1, end - first)
    beyond = F.slice("dates", end + 1, F.greatest(F.size("dates") - end, F.lit(0)))
    place = F.array_position(beyond, F.col("today"))
    return newest.filter(~F.coalesce(F.array_contains(read, F.col("today")), F.lit(False))).select(
        "feed_id", "poll_ts", F.when(place > 0, place + (end - 1)).cast("int").alias("column_idx"), F.array_max(read).alias("last_dt")
    )


def reporting_triangle(polls: DataFrame, width: int | None = DAILY_WIDTH) -> DataFrame:
    """Each date's count as it stood in the last poll of every day since, by delay in days."""
    day = utc_date(F.col("poll_ts"))
    last = successful(polls, DAILY).groupBy("feed_id", day.alias("day")).agg(F.max("poll_ts").alias("poll_ts"))
    known = series_from(polls_of(daily_polls(polls), last), width).filter(F.col("rec_dt") <= day)
    return (
        known.groupBy("feed_id", "rec_dt", "rec_territory", "poll_ts").agg(F.sum("rec_value").cast(NUM).alias("rec_value"))
        .select("feed_id", "rec_dt", "rec_territory", F.date_diff(day, "rec_dt").alias("delay_days"), "poll_ts", "rec_value")
    )


def country_daily(snapshot: DataFrame, aliases: DataFrame) -> DataFrame:
    """One daily series per country over the newest grids of all feeds, with the range of what the feeds say.

    A feed's value sums all its names of the country; the feed polled last gives ``rec_value``.
    """
    past = snapshot.filter(F.col("rec_dt") <= utc_date(F.col("poll_ts")))
    per_feed = (
        with_country_code(past, aliases).filter("iso2 is not null")
        .groupBy("iso2", "rec_dt", "feed_id").agg(F.max("poll_ts").alias("poll_ts"), F.sum("rec_value").cast(NUM).alias("value"))
    )
    newest_first = F.struct(-F.unix_micros("poll_ts"), "feed_id")
    return per_feed.groupBy("iso2", "rec_dt").agg(
        F.count(F.lit(1)).alias("n_feeds"), F.min("value").alias("low"), F.max("value").alias("high"),
        F.min_by("value", newest_first).alias("rec_value"),
    )


def retracted_alerts(announced: DataFrame, snapshot: DataFrame, polls: DataFrame) -> DataFrame:
    """Keys whose newest count lies below the largest one announced, or is gone.

    ``announced`` has DAILY_KEY and rec_value. Counts are compared as whole numbers, as messages give them.
    """
    newest = successful(polls, DAILY).groupBy("feed_id").agg(F.max("poll_ts").alias("poll_ts"))
    largest = lambda rows, name: rows.groupBy(*DAILY_KEY).agg(truncate_count(F.max("rec_value")).alias(name))
    return (
        largest(announced.filter("rec_value is not null"), "announced_value")
        .join(largest(snapshot, "current_value"), DAILY_KEY, "left").join(newest, "feed_id")
        .filter("current_value is null or current_value < announced_value")
        .select(*DAILY_KEY, "poll_ts", "announced_value", "current_value")
    )


def alert_latency(released: DataFrame, series: DataFrame, history: DataFrame) -> DataFrame:
    """Per released alert, how long before it a poll first showed the value.

    ``released`` has the alert's key, value and time ``ts``; ``history`` knows values seen before the polls of ``series``.
    """
    shown = series.select(*DAILY_TUPLE, "poll_ts").unionByName(history.select(*DAILY_TUPLE, F.col("ts").alias("poll_ts")))
    alerted = shown.join(released.select(*DAILY_TUPLE), DAILY_TUPLE, "left_semi")
    first = first_seen(alerted, DAILY_TUPLE).withColumnRenamed("ts", "first_ts")
    seconds = F.floor((F.unix_micros("ts") - F.unix_micros("first_ts")) / 1_000_000).cast("long")
    return released.join(first, DAILY_TUPLE).select(
        "feed_id", "rec_dt", "rec_territory", "rec_value", "first_ts", "ts", seconds.alias("latency_sec")
    )


def alert_rule_backtest(polls: DataFrame, log: DataFrame) -> DataFrame:
    """Alerts logged, released and missed per feed, had the follow-up rule been another.

    ``within`` is the rule as it is, ``after`` makes it a cooldown, ``any``
    drops it. A key is missed when its largest count exceeds all that was logged for it.
    """
    candidates = stored(positive_today(series_from(daily_polls(polls), today_only=True)), "alert-candidates")
    replays = {
        "within": replay_alerts(candidates, log),
        "after": cooldown_alerts(candidates, log),
        "any": replay_alerts(candidates, log, window="5000 years"),  # longer than any log
    }
    # Per rule and key, what was logged; the largest count is the same for all rules.
    largest = candidates.groupBy(*DAILY_KEY).agg(F.max("rec_value").alias("largest"))
    known = largest.join(high_water(log).select(*DAILY_KEY, "max_value"), DAILY_KEY, "left")
    feeds = successful(polls, DAILY).select("feed_id").distinct()
    reports = []
    for rule, logged in replays.items():
        per_key = logged.groupBy(*DAILY_KEY).agg(
            F.count(F.lit(1)).alias("logged"), F.count(F.when(F.col("released"), 1)).alias("released"), F.max("rec_value").alias("highest")
        )
        top = F.greatest("max_value", "highest")
        missed = F.count(F.when(top.isNull() | (F.col("largest") > top), 1))
        per_feed = known.join(per_key, DAILY_KEY, "left").groupBy("feed_id").agg(F.sum("logged").alias("logged"), F.sum("released").alias("released"), missed.alias("missed"))
        reports.append(feeds.join(per_feed, "feed_id", "left").select(
            "feed_id", F.lit(rule).alias("rule"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("logged", "released", "missed")]
        ))
    return reduce(DataFrame.unionByName, reports)
