"""Landed poll responses: reading, de-duplicating landings, choosing polls.

A poll is named by (feed_id, poll_ts, tab). The same response can land more
than once; every job counts it once. A failed fetch lands with ``values`` null
and must change no state.

Scale notes. The landed table is the large one and its ``values`` payload
dominates its size, so copies and newest polls are found from the key columns
alone. What they leave to remove or keep is a list of rows. It takes a few bytes
a row and goes to every task (``listed``), so that no grid is ever moved to meet it.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetpulse.schemas import LANDED_POLL, LANDING_KEY, TABLE_SCHEMAS
from sheetpulse.sources.state import stored


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_polls(spark: SparkSession, *paths: str) -> DataFrame:
    """Read landed poll responses with their declared schema."""
    return spark.read.schema(LANDED_POLL).parquet(*paths)


def plain_path(uri: str) -> str:
    """The path of one file, to be read, from its name in ``_metadata.file_path``."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(uri))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the named tables with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def table_pattern(tables_dir: str, name: str) -> str:
    """A pattern that matches the table's path alone, for streams, whether it is a file or a folder."""
    return table_path(tables_dir, name)[:-1] + "[t]"


def _placed(polls: DataFrame) -> DataFrame | None:
    """``polls`` with the place of each row in its file, or None if rows no longer know it, such as those of a micro-batch."""
    try:
        return polls.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_place"))
    except AnalysisException as error:
        if not (error.getCondition() or "").startswith(("UNRESOLVED_COLUMN", "FIELD_NOT_FOUND")):
            raise
        return None


def listed(polls: DataFrame, places: DataFrame, keep: bool = True) -> DataFrame:
    """Those of the ``polls`` whose ``_place`` is in ``places``, or without ``keep`` the others.

    The list is grouped by file and block of rows, which keeps it short and quick to search.
    It is stored, for the later steps that read it, and broadcast whatever its length:
    a join that shuffles would move every grid.
    """
    file, row = F.col("_place.file_path"), F.col("_place.row_index")
    block, within = F.shiftright(row, 10), row.bitwiseAND(F.lit(1023)).cast("short")
    blocks = places.groupBy(file.alias("_file"), block.alias("_block")).agg(F.collect_set(within).alias("_rows"))
    found = polls.join(F.broadcast(stored(blocks, "listed-landings")), (file == F.col("_file")) & (block == F.col("_block")), "inner" if keep else "left")
    hit = F.coalesce(F.array_contains("_rows", within), F.lit(False))
    return found.filter(hit if keep else ~hit).select(*polls.columns)


def distinct_landings(polls: DataFrame, landed: DataFrame | None = None) -> DataFrame:
    """Keep one landing per (feed_id, poll_ts, tab).

    Surplus copies are listed by their place in the files, found from the key
    columns of ``landed`` (by default ``polls``), which should not be filtered by
    payload, so that the payload isn't read for it. Rows
    without a place are grouped by key instead, which moves their payload.
    """
    placed = _placed(polls)
    if placed is None:
        return polls.dropDuplicates(LANDING_KEY)
    keys = (placed if landed is None else _placed(landed)).select(*LANDING_KEY, "_place")
    repeated = (
        keys.groupBy(*LANDING_KEY).agg(F.min("_place").alias("_kept"), F.count(F.lit(1)).alias("_copies"))
        .filter("_copies > 1").drop("_copies")
    )
    surplus = keys.join(repeated, LANDING_KEY).filter("_place != _kept")
    return listed(placed, surplus, keep=False).select(*polls.columns)


def new_landings(landings: DataFrame, handled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(polls, keys) of the landings that are not ``handled`` yet, the first landing of each.

    ``keys`` has the polls' keys, ``landed_ts``, ``ok`` and ``_place``, by which
    ``polls`` can be ``listed``. Landings that are not in files are written to some first.
    """
    placed = _placed(landings)
    if placed is None:
        placed = _placed(stored(landings, "landings"))
    every = stored(placed.select(*LANDING_KEY, "landed_ts", F.col("values").isNotNull().alias("ok"), "_place"), "landing-keys")
    first = every.groupBy(*LANDING_KEY).agg(F.min(F.struct("landed_ts", "_place", "ok")).alias("first")).select(*LANDING_KEY, "first.*")
    keys = stored(first.join(handled.select(*LANDING_KEY), LANDING_KEY, "left_anti"), "new-landings")
    others = every.join(keys, "_place", "left_anti")
    return listed(placed, others, keep=False), keys


def successful(polls: DataFrame, tab: str | None = None) -> DataFrame:
    """Landings of one tab whose fetch succeeded (``values`` not null)."""
    ok = polls.filter(F.col("values").isNotNull())
    return ok.filter(F.col("tab") == tab) if tab else ok


def newest_successful(polls: DataFrame, tab: str) -> DataFrame:
    """Each feed's newest successful poll of one tab, one landing each.

    As with copies, a list of places says which rows to read.
    """
    ok = successful(polls, tab)
    placed = _placed(ok)
    if placed is None:
        newest = ok.groupBy("feed_id").agg(F.max("poll_ts").alias("poll_ts"))
        return ok.join(newest, ["feed_id", "poll_ts"], "left_semi").dropDuplicates(LANDING_KEY)
    newest = placed.groupBy("feed_id").agg(F.max(F.struct("poll_ts", "_place"))["_place"].alias("_place"))
    return listed(placed, newest).select(*polls.columns)


def poll_status(polls: DataFrame) -> DataFrame:
    """One row per distinct poll: whether it succeeded and how many rows it has.

    ``ok`` is false for a failed fetch, which must write and alert nothing.
    """
    return polls.groupBy(*LANDING_KEY).agg(
        F.max(F.col("values").isNotNull()).alias("ok"),
        F.max(F.coalesce(F.size("values"), F.lit(0))).cast("int").alias("n_rows"),
    )


def grid_scan(polls: DataFrame) -> DataFrame:
    """Explode each distinct successful poll into numbered sheet rows.

    ``row_idx`` is the 0-based position in ``values`` taken from
    ``posexplode``, never from file order; ``cells`` is the row unchanged.
    """
    return distinct_landings(successful(polls), polls).select(
        "feed_id", "poll_ts", "tab", F.posexplode("values").alias("row_idx", "cells")
    )
