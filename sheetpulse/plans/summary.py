"""Summary grids to one typed row per territory with six measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetpulse.functions.parsing import is_blank, parse_summary_count
from sheetpulse.operators.grid import SUMMARY_COLUMNS, pick_columns
from sheetpulse.schemas import MEASURES
from sheetpulse.sources.polls import distinct_landings, newest_successful, successful

SUMMARY = "summary"


def summary_polls(polls: DataFrame, dedupe: bool = True) -> DataFrame:
    """Successful summary polls, each landing once unless ``dedupe`` is off."""
    ok = successful(polls, SUMMARY)
    return distinct_landings(ok, polls.filter(polls.tab == SUMMARY)) if dedupe else ok


def has_summary_territory(territory: Column) -> Column:
    """Not missing, not blank or white space, and not the text ``0``."""
    return ~is_blank(territory) & (territory != "0")


def drop_blank_summary_keys(picked: DataFrame) -> DataFrame:
    """Drop rows too short to have a territory, or whose territory is blank or ``0``."""
    return picked.filter(has_summary_territory(F.col("territory")))


def summary_from(polls: DataFrame) -> DataFrame:
    """Clean already chosen summary polls into typed rows (territory untrimmed)."""
    kept = drop_blank_summary_keys(pick_columns(polls, SUMMARY_COLUMNS))
    return kept.select(
        "feed_id", "poll_ts", F.col("territory").alias("rec_territory"),
        *[parse_summary_count(F.col(m)).alias(m) for m in MEASURES],
    )


def summary_table(polls: DataFrame, dedupe: bool = True) -> DataFrame:
    """Every successful summary poll cleaned into typed rows."""
    return summary_from(summary_polls(polls, dedupe))


def latest_summary_snapshot(polls: DataFrame) -> DataFrame:
    """Each feed's newest successful summary poll, cleaned."""
    return summary_from(newest_successful(polls, SUMMARY))
