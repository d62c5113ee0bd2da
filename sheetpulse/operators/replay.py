"""Replaying change detection over a sequence of polls without a loop.

Polling every poll in time order and logging what it detects looks
sequential, since each decision depends on earlier ones. It has a closed
form per daily key, because keys never affect each other and the burst guard
runs after logging, so it never feeds back into state:

1. Only rows that are positive and dated on their poll's own day are candidates.
2. Before a key first goes silent, every value above the running maximum was
   logged, so the logged maximum before a poll is the larger of the seed log's
   maximum and the maximum of all earlier polls' candidates.
3. A poll is a record when it has a row above that maximum (or none exists).
   The last alert before a record poll is the previous record poll (or the
   seed log's last alert).
4. A record poll whose last alert is the follow-up window old or older is
   muted, and mutes the key for good: nothing more is logged, so the last
   alert time freezes and every later poll is further away from it.
5. Rows of record polls before the first muted one are logged.

Each step is a window over one key ordered by poll time. Range frames on the
poll instant keep rows of the same poll together, which matters when a
territory is listed twice in a grid. A key is one date of one territory in one
feed, so a window partition holds at most a day of one key's polls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sheetpulse.operators.changes import FOLLOW_UP, MAX_RELEASED, high_water, positive_today
from sheetpulse.schemas import DAILY_KEY, NUM, POLL


def _state(candidates: DataFrame, log: DataFrame, window: str) -> DataFrame:
    seed = high_water(log).withColumnRenamed("last_ts", "seed_ts").withColumnRenamed("max_value", "seed_max")
    c = candidates.join(seed, DAILY_KEY, "left")
    order = Window.partitionBy(*DAILY_KEY).orderBy(F.unix_micros("poll_ts"))
    before = order.rangeBetween(Window.unboundedPreceding, -1)
    same = order.rangeBetween(0, 0)
    so_far = order.rangeBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*DAILY_KEY)

    c = c.withColumn("max_before", F.greatest("seed_max", F.max("rec_value").over(before)))
    c = c.withColumn("row_record", F.col("max_before").isNull() | (F.col("rec_value") > F.col("max_before")))
    c = c.withColumn("poll_record", F.max("row_record").over(same))
    c = c.withColumn(
        "last_before",
        F.greatest("seed_ts", F.max(F.when(F.col("poll_record"), F.col("poll_ts"))).over(before)),
    )
    c = c.withColumn(
        "muting",
        F.col("poll_record")
        & F.col("max_before").isNotNull()
        & (F.col("last_before") <= F.col("poll_ts") - F.expr(f"INTERVAL {window}")),
    )
    c = c.withColumn("silent", F.max("muting").over(so_far))
    c = c.withColumn("muted_from", F.min(F.when(F.col("muting"), F.col("poll_ts"))).over(whole))
    return c


def replay_alerts(
    candidates: DataFrame,
    log: DataFrame,
    window: str = FOLLOW_UP,
    max_released: int = MAX_RELEASED,
) -> DataFrame:
    """The rows polling would have logged, each poll judged against the log so far.

    ``candidates`` are series rows (feed_id, poll_ts, rec_dt, rec_territory,
    rec_value) of distinct polls; rows that are not positive or not dated on
    their poll's day may be present and are ignored. ``log`` seeds the state.
    ``released`` is true when the row's poll logged at most ``max_released``.
    """
    c = _state(positive_today(candidates), log, window)
    return _released(c.filter(F.col("row_record") & ~F.col("silent")), max_released)


def _released(logged: DataFrame, max_released: int) -> DataFrame:
    n = F.count(F.lit(1)).over(Window.partitionBy(*POLL))
    return logged.select(
        "feed_id",
        F.col("poll_ts").alias("ts"),
        "rec_dt",
        "rec_territory",
        "rec_value",
        (n <= F.lit(max_released)).alias("released"),
    )


def cooldown_alerts(
    candidates: DataFrame, log: DataFrame, window: str = FOLLOW_UP, max_released: int = MAX_RELEASED
) -> DataFrame:
    """As ``replay_alerts``, but a key alerts again only once its last alert is ``window`` old or older.

    A rise that comes too early leaves no trace, so what is logged depends on
    every decision before it. Each key's polls, a day's at most, are gone through in order.
    """
    per_poll = positive_today(candidates).groupBy(*DAILY_KEY, "poll_ts").agg(F.collect_list("rec_value").alias("found"))
    keys = per_poll.groupBy(*DAILY_KEY).agg(F.array_sort(F.collect_list(F.struct("poll_ts", "found"))).alias("polls"))
    kind = f"struct<last_ts:timestamp,max_value:{NUM.simpleString()},logged:array<struct<poll_ts:timestamp,rec_value:{NUM.simpleString()}>>>"
    start = F.struct("last_ts", "max_value", F.array().alias("logged")).cast(kind)

    def judge(state: Column, poll: Column) -> Column:
        ts, top = poll["poll_ts"], state["max_value"]
        due = state["last_ts"] <= ts - F.expr(f"INTERVAL {window}")
        new = F.filter(poll["found"], lambda value: top.isNull() | (due & (value > top)))
        after = F.struct(
            F.greatest(state["last_ts"], ts).alias("last_ts"), F.greatest(top, F.array_max(new)).alias("max_value"),
            F.concat(state["logged"], F.transform(new, lambda value: F.struct(ts.alias("poll_ts"), value.alias("rec_value")))).alias("logged"),
        )
        return F.when(F.size(new) > 0, after).otherwise(state)

    judged = keys.join(high_water(log), DAILY_KEY, "left").select(*DAILY_KEY, F.aggregate("polls", start, judge)["logged"].alias("logged"))
    return _released(judged.select(*DAILY_KEY, F.inline("logged")), max_released)


def muted_rises(candidates: DataFrame, log: DataFrame, window: str = FOLLOW_UP) -> DataFrame:
    """Rises above the logged mark that stayed silent because the last alert was too old.

    Once a key is muted its state freezes: the mark is the logged maximum
    before the muting poll and the last alert is the one before it.
    """
    c = _state(positive_today(candidates), log, window)
    whole = Window.partitionBy(*DAILY_KEY)
    frozen_max = F.greatest(
        "seed_max", F.max(F.when(F.col("poll_ts") < F.col("muted_from"), F.col("rec_value"))).over(whole)
    )
    frozen_last = F.max(F.when(F.col("poll_ts") == F.col("muted_from"), F.col("last_before"))).over(whole)
    c = c.withColumn("max_value", frozen_max).withColumn("last_ts", frozen_last)
    return c.filter(
        (F.col("poll_ts") >= F.col("muted_from")) & (F.col("rec_value") > F.col("max_value"))
    ).select("feed_id", "poll_ts", "rec_dt", "rec_territory", "rec_value", "last_ts", "max_value")
