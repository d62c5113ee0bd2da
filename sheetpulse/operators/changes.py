"""Change detection against the alert log, totals and the burst guard.

A daily key is (feed_id, rec_dt, rec_territory), compared as exact text. A row
of a snapshot deserves an alert when it is positive, dated on its poll's own
UTC day, above the largest value ever logged for its key, and either the key
was never logged or its last alert is less than the follow-up window old.
The last rule is not a cooldown: a rise after a quiet hour stays silent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetpulse.schemas import DAILY_KEY, NUM, POLL
from sheetpulse.sources.polls import utc_date

# Follow-up window: a key alerts again only while its last alert is younger.
FOLLOW_UP = "1 hour"
# Largest number of changes a poll may release; a larger burst releases none.
MAX_RELEASED = 10

SNAPSHOT_COLUMNS = ["feed_id", "poll_ts", "rec_dt", "rec_territory", "rec_value"]


def high_water(log: DataFrame) -> DataFrame:
    """Per logged key, the latest alert time and the largest non-null logged value.

    Two independent maxima; they need not come from the same log row. Partial
    aggregation runs before the shuffle, so repeated log rows cost nothing.
    """
    return log.groupBy(*DAILY_KEY).agg(
        F.max("ts").alias("last_ts"), F.max("rec_value").cast(NUM).alias("max_value")
    )


def join_last_alert(snapshot: DataFrame, log: DataFrame) -> DataFrame:
    """Attach each snapshot row's key high-water mark; null for keys never logged."""
    return snapshot.join(high_water(log), DAILY_KEY, "left").select(
        *SNAPSHOT_COLUMNS, "last_ts", "max_value"
    )


def positive_today(rows: DataFrame) -> DataFrame:
    """Rows that are positive and dated on their poll's own UTC day."""
    return rows.filter((F.col("rec_value") > 0) & (F.col("rec_dt") == utc_date(F.col("poll_ts"))))


def above_high_water(joined: DataFrame) -> DataFrame:
    """Rows never logged, or strictly above the largest logged value of their key."""
    return joined.filter(F.col("max_value").isNull() | (F.col("max_value") < F.col("rec_value")))


def within_follow_up(joined: DataFrame, window: str = FOLLOW_UP) -> DataFrame:
    """Rows never logged, or whose key's last alert is less than ``window`` old."""
    return joined.filter(
        F.col("max_value").isNull()
        | (F.col("last_ts") > F.col("poll_ts") - F.expr(f"INTERVAL {window}"))
    )


def detect_changes(snapshot: DataFrame, log: DataFrame, window: str = FOLLOW_UP) -> DataFrame:
    """Snapshot rows that deserve an alert, judged against the alert log.

    The today-and-positive filter runs before the join, so only candidate
    rows meet the aggregated log.
    """
    joined = join_last_alert(positive_today(snapshot), log)
    return within_follow_up(above_high_water(joined), window).select(*SNAPSHOT_COLUMNS)


def burst_guard(changes: DataFrame, max_released: int = MAX_RELEASED) -> DataFrame:
    """Count each poll's changes; release all of them only when there are few enough.

    The count is per poll, bounded by one grid's rows, so the window never
    gathers more than one sheet's changes in a task.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(*POLL))
    return changes.withColumn("n_changes", n).withColumn(
        "released", F.col("n_changes") <= F.lit(max_released)
    )


def territory_totals(row_totals: DataFrame) -> DataFrame:
    """Per poll and territory, the sum of all its rows' dated cells."""
    return row_totals.groupBy("feed_id", "poll_ts", "rec_territory").agg(
        F.sum("total").cast(NUM).alias("total")
    )


def attach_totals(changes: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each change's territory total from the same poll."""
    return changes.join(totals, ["feed_id", "poll_ts", "rec_territory"], "inner").select(
        *SNAPSHOT_COLUMNS, "total"
    )
