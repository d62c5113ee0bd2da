"""Sheet grids to rows: windowing, header promotion, unpivoting, column picking.

A daily grid has three banner rows, a header row of date labels and one body
row per territory. Each poll's grid is one row of the landed table, so the
header travels with its body rows inside the same record: there is no header
join and no shuffle. Labels are parsed once per poll, before any explode.

Positions are 0-based throughout. ``window`` keeps the original positions
``first .. first + width - 1``; the first kept cell is the territory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from sheetpulse.functions.parsing import parse_daily_count, parse_label_date
from sheetpulse.sources.polls import utc_date

# Layout of the daily grid: banner rows skipped, first kept column, kept width.
DAILY_SKIP_ROWS = 3
DAILY_FIRST_COL = 1
DAILY_WIDTH = 66

# Fingerprints of sheet rows that a task remembers, 16 bytes each.
RECENT_ROWS = 2**21

# Layout of the summary grid: banner rows skipped and named 0-based positions.
SUMMARY_SKIP_ROWS = 3
SUMMARY_COLUMNS = {
    "territory": 2,
    "cases": 4,
    "deaths": 8,
    "recovered": 13,
    "severe": 17,
    "tested": 21,
    "active": 24,
}


def window_cells(cells: Column, width: int | None = DAILY_WIDTH, first: int = DAILY_FIRST_COL) -> Column:
    """Cells at positions ``first`` .. ``first + width - 1``, as far as the row reaches.

    ``width=None`` keeps every cell from ``first`` to the end of the row.
    """
    if width is None:
        return F.slice(cells, first + 1, F.greatest(F.size(cells) - first, F.lit(0)))
    return F.slice(cells, first + 1, F.lit(width))


def grid_window(grid: DataFrame, width: int | None = DAILY_WIDTH, skip: int = DAILY_SKIP_ROWS) -> DataFrame:
    """Drop banner rows and cut each row to the daily window."""
    return grid.filter(F.col("row_idx") >= skip).select(
        "feed_id", "poll_ts", "row_idx", window_cells(F.col("cells"), width).alias("cells")
    )


def with_header(polls: DataFrame, width: int | None = DAILY_WIDTH, skip: int = DAILY_SKIP_ROWS) -> DataFrame:
    """Per poll: the windowed header row and its labels parsed as dates.

    Polls without a header row are dropped. Parsing happens here, once per
    poll, and never again per cell.
    """
    header = window_cells(F.get(F.col("values"), skip), width)
    return (
        polls.select("feed_id", "poll_ts", "values", header.alias("header"))
        .filter(F.col("header").isNotNull())
        .withColumn("header_dt", F.transform("header", parse_label_date))
    )


def body_rows(headed: DataFrame, width: int | None = DAILY_WIDTH, skip: int = DAILY_SKIP_ROWS) -> DataFrame:
    """One row per body row below the header, with the poll's header attached."""
    return (
        headed.select(
            "feed_id", "poll_ts", "header", "header_dt",
            F.posexplode("values").alias("row_idx", "cells"),
        )
        .filter(F.col("row_idx") > skip)
        .withColumn("cells", window_cells(F.col("cells"), width))
    )


def promote_header(polls: DataFrame, width: int | None = DAILY_WIDTH) -> DataFrame:
    """Body rows of each daily grid with that grid's header cells as labels."""
    return body_rows(with_header(polls, width), width).select(
        "feed_id", "poll_ts", "row_idx", "header", "cells"
    )


def _positions(header: Column, keep=None) -> Column:
    """Header positions 1 .. size(header) - 1, optionally filtered."""
    seq = F.sequence(F.lit(1), F.greatest(F.size(header) - 1, F.lit(1)))
    return F.filter(seq, lambda j: (j < F.size(header)) & (keep(j) if keep else F.lit(True)))


def unpivot(rows: DataFrame) -> DataFrame:
    """One row per body row and header position, blanks and all.

    ``label`` is the header text, ``territory`` the row's first kept cell and
    ``cell`` the row's cell at that position (null where the row is shorter).
    Cells beyond the header's end are ignored.
    """
    # Picking cells in a plain projection lets whole-stage code generation compile it.
    labelled = rows.select("feed_id", "poll_ts", "row_idx", "cells", F.posexplode("header").alias("pos", "label")).filter("pos >= 1")
    cells = F.col("cells")
    return labelled.select(
        "feed_id", "poll_ts", "row_idx", "label", F.get(cells, F.lit(0)).alias("territory"), F.get(cells, F.col("pos")).alias("cell")
    )


def has_territory(territory: Column) -> Column:
    """A daily territory cell that is neither missing nor exactly empty (no trimming)."""
    return territory.isNotNull() & (territory != "")


def fingerprint(*content: str) -> Column:
    """16 bytes that are equal for equal columns only, nulls and the borders of cells included."""
    return F.unhex(F.md5(F.to_json(F.struct(*content))))


def _unlike_recent(names: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """False for fingerprints that this task met before, as far as a table of fixed size still knows them."""
    recent = np.zeros((RECENT_ROWS, 2), np.uint64)
    for batch in names:
        name = np.frombuffer(b"".join(batch), np.uint64).reshape(-1, 2)
        place = name[:, 0] % np.uint64(RECENT_ROWS)
        new = (recent[place] != name).any(axis=1)
        recent[place] = name
        yield pd.Series(new & ~batch.duplicated().to_numpy())


def texts_by_name(rows: DataFrame) -> DataFrame:
    """The distinct sheet rows among ``rows``, whose column ``name`` is the ``fingerprint`` of all others.

    Most rows repeat one that the same task has just met. They are dropped by their
    fingerprints before the rest is brought together, so a task keeps no texts in memory
    however much it reads.
    """
    unlike_recent = F.pandas_udf(_unlike_recent, BooleanType()).asNondeterministic()
    return rows.filter(unlike_recent("name")).repartition("name").dropDuplicates(["name"])


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Body rows that a feed showed in many polls, each once with the smallest ``poll_ts``.

    Consecutive polls of a sheet are nearly equal, so grouping rows as they
    are, by header dates and cells, leaves few to explode and parse. Only for
    results that depend on which values occurred and when first, not on how often.
    """
    return rows.groupBy("feed_id", "header_dt", "cells").agg(F.min("poll_ts").alias("poll_ts"), F.lit(0).alias("row_idx"))


def series_entries(rows: DataFrame, today_only: bool = False) -> DataFrame:
    """Typed series rows from body rows: dated positions of rows with a territory.

    The header's dates are exploded with their positions and each cell is
    picked and parsed in a plain projection, which whole-stage code
    generation compiles. A missing or blank cell parses to 0. With
    ``today_only`` only positions dated on the poll's own UTC day are kept
    (all that change detection reads); they are chosen inside the array
    first, so no other position is exploded.
    """
    cells, header_dt = F.col("cells"), F.col("header_dt")
    with_territory = rows.filter(has_territory(F.get(cells, 0)))
    if today_only:
        today = utc_date(F.col("poll_ts"))
        wanted = _positions(F.col("header"), lambda j: F.get(header_dt, j) == today)
        exploded = with_territory.select(
            "feed_id", "poll_ts", "row_idx", "cells", "header_dt", F.explode(wanted).alias("pos")
        ).withColumn("rec_dt", F.get(header_dt, F.col("pos")))
    else:
        exploded = with_territory.select(
            "feed_id", "poll_ts", "row_idx", "cells", F.posexplode(header_dt).alias("pos", "rec_dt")
        ).filter((F.col("pos") >= 1) & F.col("rec_dt").isNotNull())
    return exploded.select(
        "feed_id", "poll_ts", "row_idx",
        F.get(cells, 0).alias("rec_territory"),
        "rec_dt",
        parse_daily_count(F.get(cells, F.col("pos"))).alias("rec_value"),
    )


def header_rejects(headed: DataFrame, skip: int = DAILY_SKIP_ROWS, first: int = DAILY_FIRST_COL) -> DataFrame:
    """Header labels that are not dates, with how many territory cells each one costs.

    Computed per poll record: the count of body rows with a territory is an
    array filter over the poll's own rows, so nothing is shuffled.
    """
    body = F.slice(F.col("values"), skip + 2, F.greatest(F.size("values") - skip - 1, F.lit(0)))
    lost = F.size(F.filter(body, lambda r: has_territory(F.get(r, first))))
    bad = F.transform(
        _positions(F.col("header"), lambda j: F.get(F.col("header_dt"), j).isNull()),
        lambda j: F.struct((j + first).alias("column_idx"), F.get(F.col("header"), j).alias("label")),
    )
    return headed.select("feed_id", "poll_ts", lost.cast("long").alias("lost_rows"), F.inline(bad)).select(
        "feed_id", "poll_ts", "column_idx", "label", "lost_rows"
    )


def pick_columns(polls: DataFrame, columns: dict[str, int] = SUMMARY_COLUMNS, skip: int = SUMMARY_SKIP_ROWS) -> DataFrame:
    """Summary rows below the banners with named cells picked by position.

    A position beyond the row's end gives null. No header row is removed.
    """
    rows = polls.select("feed_id", "poll_ts", F.posexplode("values").alias("row_idx", "cells"))
    return rows.filter(F.col("row_idx") >= skip).select(
        "feed_id", "poll_ts", "row_idx",
        *[F.get(F.col("cells"), pos).alias(name) for name, pos in columns.items()],
    )
