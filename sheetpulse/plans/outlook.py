"""What counts say beyond their own value: unusual days, and recent days once all reports are in."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from sheetpulse.plans.daily import latest_daily_snapshot
from sheetpulse.plans.reports import reporting_triangle
from sheetpulse.schemas import DAILY_KEY, NUM
from sheetpulse.sources.polls import utc_date

#: The days before a date that its count is compared with; the two days just before it may still lack reports.
BASELINE_DAYS = (-9, -3)
DEVIATIONS = 3


@F.udf(BooleanType())
def stands_out(value, baseline):
    """Whether ``value`` lies more than DEVIATIONS sample standard deviations above the mean, without rounding."""
    n, above = len(baseline), [Fraction(value) - Fraction(b) for b in baseline]
    total, squares = sum(above), sum(a * a for a in above)
    # mean of above > DEVIATIONS * deviation, squared and freed of fractions
    return total > 0 and total**2 * (n - 1) > DEVIATIONS**2 * n * (n * squares - total**2)


def outbreak_signals(polls: DataFrame) -> DataFrame:
    """Dates of the newest grids on which a territory's count stood far above its level of the week before."""
    counts = (
        latest_daily_snapshot(polls, width=None).filter(F.col("rec_dt") <= utc_date(F.col("poll_ts")))
        .groupBy(*DAILY_KEY, "poll_ts").agg(F.sum("rec_value").cast(NUM).alias("rec_value"))
    )
    before = Window.partitionBy("feed_id", "rec_territory").orderBy(F.unix_date("rec_dt")).rangeBetween(*BASELINE_DAYS)
    number = F.col("rec_value").cast("double")
    judged = (
        counts.withColumn("before", F.collect_list("rec_value").over(before))
        .withColumn("baseline", F.avg(number).over(before))
        .withColumn("threshold", F.col("baseline") + DEVIATIONS * F.stddev_samp(number).over(before))
        .filter(F.size("before") == BASELINE_DAYS[1] - BASELINE_DAYS[0] + 1)
    )
    # Whatever rounding could decide is left to the exact comparison, and nothing else is sent to it.
    near = judged.filter(number >= F.col("threshold") - 1e-6 * F.greatest(F.abs(number), F.abs("threshold")))
    return near.filter(stands_out("rec_value", "before")).select("feed_id", "poll_ts", "rec_dt", "rec_territory", "rec_value", "baseline", "threshold")


def nowcast(polls: DataFrame) -> DataFrame:
    """What the counts of each feed's newest polled day will come to, if late reports add as much as they did before.

    A feed's growth at a delay is how much the counts known on the day before
    and on that day rose together.
    """
    triangle = reporting_triangle(polls, width=None)
    by_delay = Window.partitionBy(*DAILY_KEY).orderBy("delay_days")
    day_before = F.when(F.lag("delay_days").over(by_delay) == F.col("delay_days") - 1, F.lag("rec_value").over(by_delay))
    sums = triangle.withColumn("day_before", day_before).filter("day_before is not null").groupBy("feed_id", "delay_days").agg(F.sum("rec_value").alias("new"), F.sum("day_before").alias("old"))
    growth = F.when((F.col("new") > 0) & (F.col("old") > 0), F.col("new").cast("double") / F.col("old").cast("double")).otherwise(F.lit(1.0))
    per_feed = triangle.groupBy("feed_id").agg(F.max(utc_date(F.col("poll_ts"))).alias("day")).join(
        sums.groupBy("feed_id").agg(F.array_sort(F.collect_list(F.struct("delay_days", growth.alias("growth")))).alias("growths")), "feed_id", "left"
    )
    later = F.filter(F.coalesce("growths", F.array()), lambda g: g["delay_days"] > F.col("delay_days"))
    return (
        triangle.join(per_feed, "feed_id").filter(utc_date(F.col("poll_ts")) == F.col("day"))
        .select(*DAILY_KEY, "delay_days", "rec_value", F.aggregate(later, F.col("rec_value").cast("double"), lambda n, g: n * g["growth"]).alias("expected"))
    )
