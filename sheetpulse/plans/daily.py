"""Daily grids to a typed long series, snapshots and totals.

``daily_series`` is the cleaning pipeline of a daily grid: window the grid,
promote the header, unpivot, fill blank cells with 0, drop rows without a
territory, parse dates and counts. Undated header labels leave the series and
go to ``header_rejects`` instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetpulse.operators.changes import SNAPSHOT_COLUMNS, territory_totals
from sheetpulse.operators.grid import (
    DAILY_WIDTH,
    body_rows,
    distinct_rows,
    header_rejects,
    series_entries,
    with_header,
)
from sheetpulse.sources.polls import distinct_landings, newest_successful, successful, utc_date
from sheetpulse.sources.state import stored

DAILY = "daily"


def daily_polls(polls: DataFrame, dedupe: bool = True) -> DataFrame:
    """Successful daily polls, each landing once unless ``dedupe`` is off.

    Jobs whose result is a set or a minimum (histories, distinct names) pass
    ``dedupe=False``: a repeated landing cannot change them, so they skip
    the de-duplication step entirely.
    """
    ok = successful(polls, DAILY)
    return distinct_landings(ok, polls.filter(polls.tab == DAILY)) if dedupe else ok


def series_from(polls: DataFrame, width: int | None = DAILY_WIDTH, today_only: bool = False) -> DataFrame:
    """Clean already chosen daily polls into (feed_id, poll_ts, rec_dt, rec_territory, rec_value)."""
    rows = body_rows(with_header(polls, width), width)
    return series_entries(rows, today_only).select(*SNAPSHOT_COLUMNS)


def daily_series(polls: DataFrame, width: int | None = DAILY_WIDTH, dedupe: bool = True) -> DataFrame:
    """Every successful daily poll cleaned into a typed long series.

    ``width=None`` lifts the 66-column cut so wide sheets keep their newest dates.
    """
    return series_from(daily_polls(polls, dedupe), width)


def distinct_series(polls: DataFrame, width: int | None = DAILY_WIDTH) -> DataFrame:
    """Every value that chosen daily polls show, with the smallest poll_ts of each sheet row showing it.

    Like ``series_from`` but for results that are sets or minima: a sheet row
    is parsed once, however many polls repeat it, so copies may stay too. Rows of
    one territory are brought together before they are parsed: their many equal
    values then meet in one task, and no value has to be moved.
    """
    rows = distinct_rows(body_rows(with_header(polls, width), width)).repartition("feed_id", F.get("cells", F.lit(0)))
    return series_entries(rows).select(*SNAPSHOT_COLUMNS)


def series_of_keys(polls: DataFrame, keys: DataFrame) -> DataFrame:
    """What chosen daily polls show for ``keys`` (feed_id, rec_dt, rec_territory) alone.

    No other cell is parsed. The wanted dates of each territory are stored, so that
    the planner knows how short the list is and leaves the sheet rows where they are.
    """
    dates = keys.groupBy("feed_id", F.col("rec_territory").alias("territory")).agg(F.collect_set("rec_dt").alias("dates"))
    rows = body_rows(with_header(polls)).withColumn("territory", F.get("cells", F.lit(0)))
    wanted = F.transform("header_dt", lambda day: F.when(F.array_contains("dates", day), day))
    found = rows.join(stored(dates, "wanted-dates"), ["feed_id", "territory"]).withColumn("header_dt", wanted)
    return series_entries(found).select(*SNAPSHOT_COLUMNS)


def latest_daily_snapshot(polls: DataFrame, width: int | None = DAILY_WIDTH) -> DataFrame:
    """Each feed's newest successful daily poll, cleaned; older polls contribute nothing."""
    return series_from(newest_successful(polls, DAILY), width)


def totals_from(polls: DataFrame, width: int | None = DAILY_WIDTH) -> DataFrame:
    """Per chosen poll and territory, the sum of all its dated cells.

    Partial aggregation sums each territory's cells before the shuffle, so
    only one row per poll, territory and task is exchanged.
    """
    series = series_from(polls, width).withColumnRenamed("rec_value", "total")
    return territory_totals(series)


def rejects_from(polls: DataFrame, width: int | None = DAILY_WIDTH) -> DataFrame:
    """Undated header labels of chosen polls, with the territory cells they cost."""
    return header_rejects(with_header(polls, width))


def polls_of(polls: DataFrame, keys: DataFrame) -> DataFrame:
    """Those of the distinct ``polls`` that ``keys`` (feed_id, poll_ts) names.

    The keys are grouped by feed and month, which keeps their list short, and
    broadcast whatever its length, as a join that shuffles would move every grid.
    """
    month = F.trunc(utc_date(F.col("poll_ts")), "month")
    wanted = stored(keys.groupBy("feed_id", month.alias("_month")).agg(F.collect_set("poll_ts").alias("_times")), "wanted-polls")
    found = polls.withColumn("_month", month).join(F.broadcast(wanted), ["feed_id", "_month"])
    return found.filter(F.array_contains("_times", F.col("poll_ts"))).select(*polls.columns)
