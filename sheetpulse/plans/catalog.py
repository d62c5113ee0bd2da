"""Every job of the library as a function of (spark, tables_dir).

``tables_dir`` is a folder holding the named tables as ``<name>.parquet``:
``sheet_polls`` (landed responses), ``feeds``, ``alert_log``,
``daily_history``, ``summary_history``, ``country_aliases`` and ``channels``.
Each function reads what it needs with declared schemas and returns a lazy
DataFrame; nothing is collected except bounded configuration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sheetpulse.functions import text
from sheetpulse.functions.parsing import fill_blank, parse_daily_count, parse_label_date, parse_summary_count
from sheetpulse.operators import changes as ch
from sheetpulse.operators import grid
from sheetpulse.operators.countries import with_country_code
from sheetpulse.operators.replay import muted_rises as replay_muted_rises
from sheetpulse.operators.replay import replay_alerts
from sheetpulse.operators.revisions import (
    DAILY_TUPLE,
    SUMMARY_TUPLE,
    daily_revisions as new_daily_tuples,
    first_seen,
    ingest_stamp as stamp,
    summary_revisions as new_summary_tuples,
    unseen,
)
from sheetpulse.plans import alerts, daily, history, outlook, reports, summary, unread
from sheetpulse.plans.cycle import Dimensions, create_state, run_poll_cycle
from sheetpulse.schemas import MEASURES, NUM
from sheetpulse.sources import polls as src
from sheetpulse.sources.state import StateStore, fail_on_bad_rows, new_run_root, required_nulls_report
from sheetpulse.streaming.polling import run_until_caught_up


#: State tables that only grow.
LOGS = ["alert_log", "daily_history", "summary_history"]


def _polls(spark: SparkSession, d: str) -> DataFrame:
    return src.read_polls(spark, src.table_path(d, "sheet_polls"))


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return src.read_table(spark, d, name)


def _latest_daily(spark: SparkSession, d: str) -> DataFrame:
    return daily.latest_daily_snapshot(_polls(spark, d))


def _distinct_series(spark: SparkSession, d: str) -> DataFrame:
    return daily.distinct_series(src.successful(_polls(spark, d), daily.DAILY))


def _latest_summary(spark: SparkSession, d: str) -> DataFrame:
    return summary.latest_summary_snapshot(_polls(spark, d))


def _unseen_daily(spark: SparkSession, d: str) -> DataFrame:
    return new_daily_tuples(_distinct_series(spark, d), _t(spark, d, "daily_history"))


def _appended(store: StateStore, table: str, rows: DataFrame) -> DataFrame:
    """Append rows as one batch, which a retry replaces, and read that batch back."""
    store.append(table, rows, 0)
    return store.read(table).filter("batch_id = 0").select(*rows.columns)


def _replaced(spark: SparkSession, d: str, store: StateStore, tab: str, rows: DataFrame) -> DataFrame:
    """Replace the snapshot of every feed with a successful poll of the tab, and read the snapshots back."""
    polls = src.successful(_polls(spark, d), tab).groupBy("feed_id").agg(F.max("poll_ts").alias("poll_ts"))
    store.create_missing(names=["snapshot_slots"])
    store.replace_snapshot(f"latest_{tab}", rows, polls, 0)
    return store.read(f"latest_{tab}").select(*rows.columns)


# --- scans and sources -------------------------------------------------------


def grid_scan(spark: SparkSession, d: str) -> DataFrame:
    """Landed responses exploded into numbered sheet rows, each poll once."""
    return src.grid_scan(_polls(spark, d))


def skip_failed_polls(spark: SparkSession, d: str) -> DataFrame:
    """Distinct polls with ``ok`` false for failed fetches and their row counts."""
    return src.poll_status(_polls(spark, d))


def feed_poll_health(spark: SparkSession, d: str) -> DataFrame:
    """Per feed and tab: landed, failed, repeated and late polls and the time range."""
    return reports.feed_poll_health(_polls(spark, d))


def duplicate_landings(spark: SparkSession, d: str) -> DataFrame:
    """Polls that landed more than once."""
    return reports.duplicate_landings(_polls(spark, d))


def poll_gap_quantiles(spark: SparkSession, d: str) -> DataFrame:
    """Approximate median and 95th percentile of gaps between polls per feed and tab."""
    return reports.poll_gap_quantiles(_polls(spark, d))


def stale_feeds(spark: SparkSession, d: str) -> DataFrame:
    """Registered feeds whose daily polling has fallen behind."""
    return reports.stale_feeds(_polls(spark, d), _t(spark, d, "feeds"))


# --- daily grid cleaning -------------------------------------------------------


def _daily_scan(spark: SparkSession, d: str) -> DataFrame:
    scan = src.grid_scan(src.successful(_polls(spark, d), daily.DAILY))
    return scan.drop("tab")


def grid_window(spark: SparkSession, d: str) -> DataFrame:
    """Daily rows below the banners, cut to positions 1 to 66."""
    return grid.grid_window(_daily_scan(spark, d))


def promote_header(spark: SparkSession, d: str) -> DataFrame:
    """Daily body rows with their grid's header cells attached."""
    return grid.promote_header(daily.daily_polls(_polls(spark, d)))


def _unpivoted(spark: SparkSession, d: str, dedupe: bool = True) -> DataFrame:
    p = daily.daily_polls(_polls(spark, d), dedupe)
    return grid.unpivot(grid.body_rows(grid.with_header(p)))


def unpivot_series(spark: SparkSession, d: str) -> DataFrame:
    """One row per daily body row and header label, blanks kept."""
    return _unpivoted(spark, d)


def fill_blanks(spark: SparkSession, d: str) -> DataFrame:
    """Unpivoted daily rows with blank cells replaced by the text 0."""
    return _unpivoted(spark, d).withColumn("cell", fill_blank(F.col("cell")))


def drop_blank_daily_keys(spark: SparkSession, d: str) -> DataFrame:
    """Filled daily rows whose territory is present and not empty."""
    return fill_blanks(spark, d).filter(grid.has_territory(F.col("territory")))


def parse_dates(spark: SparkSession, d: str) -> DataFrame:
    """Every distinct daily header label and the date it reads as, or null.

    Labels come from the header row alone; body cells are never exploded.
    """
    p = daily.daily_polls(_polls(spark, d), dedupe=False).filter(F.size("values") > grid.DAILY_SKIP_ROWS + 1)
    headers = grid.with_header(p).select(F.posexplode("header").alias("pos", "label")).filter("pos >= 1")
    return headers.select("label").distinct().select("label", parse_label_date(F.col("label")).alias("rec_dt"))


def parse_daily_counts(spark: SparkSession, d: str) -> DataFrame:
    """Every distinct filled daily cell text and the count it parses to."""
    cells = _unpivoted(spark, d, dedupe=False).select(fill_blank(F.col("cell")).alias("cell")).distinct()
    return cells.select("cell", parse_daily_count(F.col("cell")).alias("rec_value"))


def daily_series(spark: SparkSession, d: str) -> DataFrame:
    """Every daily grid cleaned into a typed long series."""
    return daily.daily_series(_polls(spark, d))


def unbounded_daily_series(spark: SparkSession, d: str) -> DataFrame:
    """The daily series without the 66-column cut."""
    return daily.daily_series(_polls(spark, d), width=None)


def header_rejects(spark: SparkSession, d: str) -> DataFrame:
    """Undated header labels per poll with the territory cells each one cost, as written to the rejects table."""
    rejects = daily.rejects_from(daily.daily_polls(_polls(spark, d)))
    return _appended(StateStore(spark, new_run_root(spark, "header-rejects")), "header_rejects", rejects)


def unread_counts(spark: SparkSession, d: str) -> DataFrame:
    """Cells holding text that is no number, which cleaning turned into zero cases, as written to the quarantine table."""
    store = StateStore(spark, new_run_root(spark, "unread-counts"))
    return _appended(store, "unread_counts", unread.unread_counts(_polls(spark, d)))


def snapshot_replace_daily(spark: SparkSession, d: str) -> DataFrame:
    """The stored daily snapshot after each feed's was replaced by its newest successful poll, cleaned."""
    store = StateStore(spark, new_run_root(spark, "daily-snapshot"))
    return _replaced(spark, d, store, "daily", _latest_daily(spark, d))


def sort_series(spark: SparkSession, d: str) -> DataFrame:
    """Latest snapshot rows numbered per feed by date, territory and value.

    One feed's snapshot is one grid, so the numbering window is bounded.
    """
    snap = _latest_daily(spark, d)
    w = Window.partitionBy("feed_id").orderBy("rec_dt", "rec_territory", "rec_value")
    return snap.select("feed_id", F.row_number().over(w).alias("seq"), *ch.SNAPSHOT_COLUMNS[1:])


def cumulative_series(spark: SparkSession, d: str) -> DataFrame:
    """Running total by date per territory over each feed's latest snapshot."""
    per_day = _latest_daily(spark, d).groupBy("feed_id", "rec_territory", "rec_dt").agg(
        F.sum("rec_value").alias("v")
    )
    w = Window.partitionBy("feed_id", "rec_territory").orderBy("rec_dt").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("feed_id", "rec_territory", "rec_dt", F.sum("v").over(w).cast(NUM).alias("cum_value"))


def first_positive_dates(spark: SparkSession, d: str) -> DataFrame:
    """Per territory of each latest snapshot, the first date with a positive count."""
    pos = _latest_daily(spark, d).filter(F.col("rec_value") > 0)
    per_day = pos.groupBy("feed_id", "rec_territory", "rec_dt").agg(F.max("rec_value").alias("v"))
    first = per_day.groupBy("feed_id", "rec_territory").agg(F.min(F.struct("rec_dt", "v")).alias("f"))
    return first.select("feed_id", "rec_territory", F.col("f.rec_dt").alias("first_dt"), F.col("f.v").alias("first_value"))


def duplicate_territory_rows(spark: SparkSession, d: str) -> DataFrame:
    """Territories on more than one row of a feed's newest daily grid."""
    snap = _latest_daily(spark, d)
    per = snap.groupBy("feed_id", "poll_ts", "rec_territory").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("rec_dt").alias("dates")
    )
    return per.filter("n > dates").select(
        "feed_id", "poll_ts", "rec_territory", F.floor(F.col("n") / F.col("dates")).cast("long").alias("copies")
    )


def _daily_names(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_series(spark, d).select("rec_territory").distinct()


def hashtag(spark: SparkSession, d: str) -> DataFrame:
    """Hashtag of every distinct daily territory name."""
    return _daily_names(spark, d).select("rec_territory", text.hashtag(F.col("rec_territory")).alias("hashtag"))


def country_code_lookup(spark: SparkSession, d: str) -> DataFrame:
    """Every distinct daily territory name resolved to a country code, or null."""
    return with_country_code(_daily_names(spark, d), _t(spark, d, "country_aliases")).select("rec_territory", "iso2")


def flag_emoji(spark: SparkSession, d: str) -> DataFrame:
    """Every distinct daily territory's flag, empty when unresolved."""
    return country_code_lookup(spark, d).select("rec_territory", text.flag_emoji(F.col("iso2")).alias("flag"))


def territory_key_collisions(spark: SparkSession, d: str) -> DataFrame:
    """Letters-only keys shared by different territory spellings."""
    return reports.territory_key_collisions(_daily_names(spark, d))


def unresolved_territories(spark: SparkSession, d: str) -> DataFrame:
    """Territories of the latest snapshots with no country code."""
    snap = _latest_daily(spark, d)
    coded = with_country_code(snap, _t(spark, d, "country_aliases"))
    return coded.filter(F.col("iso2").isNull()).groupBy("feed_id", "rec_territory").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


# --- summary grid cleaning -------------------------------------------------------


def grid_pick_columns(spark: SparkSession, d: str) -> DataFrame:
    """Summary rows below the banners with the seven named cells picked."""
    return grid.pick_columns(summary.summary_polls(_polls(spark, d)))


def drop_blank_summary_keys(spark: SparkSession, d: str) -> DataFrame:
    """Picked summary rows with a real territory."""
    return summary.drop_blank_summary_keys(grid_pick_columns(spark, d))


def parse_summary_counts(spark: SparkSession, d: str) -> DataFrame:
    """Every distinct summary measure text and the number it parses to."""
    picked = summary.drop_blank_summary_keys(grid.pick_columns(summary.summary_polls(_polls(spark, d), dedupe=False)))
    texts = picked.select(F.explode(F.array(*[F.col(m) for m in MEASURES])).alias("cell")).distinct()
    return texts.select("cell", parse_summary_count(F.col("cell")).alias("rec_value"))


def summary_table(spark: SparkSession, d: str) -> DataFrame:
    """Every summary grid cleaned into typed rows."""
    return summary.summary_table(_polls(spark, d))


def snapshot_replace_summary(spark: SparkSession, d: str) -> DataFrame:
    """The stored summary snapshot after each feed's was replaced by its newest successful poll, cleaned."""
    store = StateStore(spark, new_run_root(spark, "summary-snapshot"))
    return _replaced(spark, d, store, "summary", _latest_summary(spark, d))


def summary_measure_deltas(spark: SparkSession, d: str) -> DataFrame:
    """Measure changes between consecutive summary polls."""
    p = _polls(spark, d)
    return reports.summary_measure_deltas(summary.summary_table(p), p)


def summary_daily_reconcile(spark: SparkSession, d: str) -> DataFrame:
    """Newest daily totals against newest summary case counts, per feed and territory."""
    p = _polls(spark, d)
    totals = daily.totals_from(src.newest_successful(p, daily.DAILY)).select(
        "feed_id", "rec_territory", F.col("total").alias("daily_total")
    )
    cases = summary.latest_summary_snapshot(p).groupBy("feed_id", "rec_territory").agg(
        F.sum("cases").cast(NUM).alias("summary_cases")
    )
    both = totals.join(cases, ["feed_id", "rec_territory"], "full")
    return both.select(
        "feed_id", "rec_territory", "daily_total", "summary_cases",
        (F.col("summary_cases") - F.col("daily_total")).cast(NUM).alias("diff"),
    )


# --- histories -------------------------------------------------------------------


def daily_revisions(spark: SparkSession, d: str) -> DataFrame:
    """Tuples of each feed's newest daily poll that the history never saw."""
    return new_daily_tuples(_latest_daily(spark, d), _t(spark, d, "daily_history"))


def summary_revisions(spark: SparkSession, d: str) -> DataFrame:
    """Tuples of each feed's newest summary poll that the history never saw."""
    return new_summary_tuples(_latest_summary(spark, d), _t(spark, d, "summary_history"))


def daily_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Store the daily snapshots, rejects and never seen tuples of all daily polls; returns the tuples appended."""
    store = StateStore(spark, new_run_root(spark, "daily-ingest"))
    _replaced(spark, d, store, "daily", _latest_daily(spark, d))
    _appended(store, "header_rejects", daily.rejects_from(daily.daily_polls(_polls(spark, d))))
    return _appended(store, "daily_history", stamp(_unseen_daily(spark, d), DAILY_TUPLE)).drop("id")


def summary_ingest(spark: SparkSession, d: str) -> DataFrame:
    """Store the summary snapshots and never seen tuples of all summary polls; returns the tuples appended."""
    store = StateStore(spark, new_run_root(spark, "summary-ingest"))
    _replaced(spark, d, store, "summary", _latest_summary(spark, d))
    new = new_summary_tuples(summary.summary_table(_polls(spark, d), dedupe=False), _t(spark, d, "summary_history"))
    return _appended(store, "summary_history", stamp(new, SUMMARY_TUPLE)).drop("id")


def ingest_stamp(spark: SparkSession, d: str) -> DataFrame:
    """New daily history rows with a repeatable 64-bit id."""
    return stamp(_unseen_daily(spark, d), DAILY_TUPLE)


def revision_counts(spark: SparkSession, d: str) -> DataFrame:
    """Per daily key: distinct values ever shown and the first time it was seen."""
    hist = _t(spark, d, "daily_history").select("feed_id", "ts", "rec_dt", "rec_territory", "rec_value")
    series = _distinct_series(spark, d).select(
        "feed_id", F.col("poll_ts").alias("ts"), "rec_dt", "rec_territory", "rec_value"
    )
    both = series.unionByName(hist)
    per_value = both.groupBy("feed_id", "rec_dt", "rec_territory", "rec_value").agg(F.min("ts").alias("ts"))
    return per_value.groupBy("feed_id", "rec_dt", "rec_territory").agg(
        F.count("rec_value").alias("n_values"), F.min("ts").alias("first_seen")
    )


# --- change detection --------------------------------------------------------------


def alert_high_water(spark: SparkSession, d: str) -> DataFrame:
    """Per alerted key, the last alert time and the largest alerted value."""
    return ch.high_water(_t(spark, d, "alert_log"))


def join_last_alert(spark: SparkSession, d: str) -> DataFrame:
    """Latest snapshot rows with their key's high-water mark."""
    return ch.join_last_alert(_latest_daily(spark, d), _t(spark, d, "alert_log"))


def positive_today(spark: SparkSession, d: str) -> DataFrame:
    """Latest snapshot rows that are positive and dated on their poll's day."""
    return ch.positive_today(_latest_daily(spark, d))


def above_high_water(spark: SparkSession, d: str) -> DataFrame:
    """Latest snapshot rows above their key's logged maximum, or never logged."""
    return ch.above_high_water(join_last_alert(spark, d))


def within_follow_up(spark: SparkSession, d: str) -> DataFrame:
    """Latest snapshot rows never logged, or last logged under an hour before the poll."""
    return ch.within_follow_up(join_last_alert(spark, d))


def detect_changes(spark: SparkSession, d: str) -> DataFrame:
    """Rows of each feed's newest daily snapshot that deserve an alert."""
    return ch.detect_changes(_latest_daily(spark, d), _t(spark, d, "alert_log"))


def burst_guard(spark: SparkSession, d: str) -> DataFrame:
    """Detected changes with their poll's change count and whether they are released."""
    return ch.burst_guard(detect_changes(spark, d))


def territory_totals(spark: SparkSession, d: str) -> DataFrame:
    """Per daily poll and territory, the sum of all its values."""
    return daily.totals_from(daily.daily_polls(_polls(spark, d)))


def truncate_counts(spark: SparkSession, d: str) -> DataFrame:
    """Territory totals truncated toward zero into whole counts."""
    return territory_totals(spark, d).select(
        "feed_id", "poll_ts", "rec_territory", text.truncate_count(F.col("total")).alias("total_count")
    )


def format_thousands(spark: SparkSession, d: str) -> DataFrame:
    """Whole territory totals written with comma thousands separators."""
    return truncate_counts(spark, d).select(
        "feed_id", "poll_ts", "rec_territory", text.thousands(F.col("total_count")).alias("text")
    )


def _newest_changes_with_totals(spark: SparkSession, d: str) -> DataFrame:
    p = _polls(spark, d)
    newest = src.newest_successful(p, daily.DAILY)
    changes = ch.detect_changes(daily.series_from(newest, today_only=True), _t(spark, d, "alert_log"))
    return ch.attach_totals(changes, daily.totals_from(newest))


def attach_totals(spark: SparkSession, d: str) -> DataFrame:
    """Each newest-poll change with its territory's total over the same snapshot."""
    return _newest_changes_with_totals(spark, d)


def alert_sentence(spark: SparkSession, d: str) -> DataFrame:
    """Each newest-poll change rendered as one of the four alert sentences."""
    return alerts.render(_newest_changes_with_totals(spark, d), _t(spark, d, "country_aliases"))


def status_envelope(spark: SparkSession, d: str) -> DataFrame:
    """Alert sentences wrapped with their feed's status header and footer."""
    return alerts.envelope(alert_sentence(spark, d), _t(spark, d, "feeds"))


def webhook_payload(spark: SparkSession, d: str) -> DataFrame:
    """Status texts as chat webhook JSON bodies."""
    return status_envelope(spark, d).select(*alerts.ALERT_COLUMNS, text.webhook_payload(F.col("status")).alias("payload"))


def alert_log_append(spark: SparkSession, d: str) -> DataFrame:
    """The stored alert log after appending every change of the newest polls, guard or not."""
    store = _seeded_store(spark, d, "alert-log", names=["alert_log"])
    columns = ["feed_id", "ts", "rec_dt", "rec_territory", "rec_value"]
    _appended(store, "alert_log", detect_changes(spark, d).withColumnRenamed("poll_ts", "ts").select(*columns))
    return store.read("alert_log").select(*columns)


# --- replay over all polls ---------------------------------------------------------


def _replay(spark: SparkSession, d: str) -> DataFrame:
    candidates = daily.series_from(daily.daily_polls(_polls(spark, d)), today_only=True)
    return replay_alerts(candidates, _t(spark, d, "alert_log"))


def alert_replay(spark: SparkSession, d: str) -> DataFrame:
    """The alert log that polling every daily poll in order would have written."""
    return _replay(spark, d)


def alert_counts_by_day(spark: SparkSession, d: str) -> DataFrame:
    """Per feed and UTC day, changes logged and released by the replayed polling."""
    return _replay(spark, d).groupBy("feed_id", src.utc_date(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("logged"),
        F.count(F.when(F.col("released"), 1)).alias("released"),
        F.count_distinct("rec_territory").alias("territories"),
    )


def withheld_bursts(spark: SparkSession, d: str) -> DataFrame:
    """Polls whose logged changes exceeded the guard."""
    per = _replay(spark, d).groupBy("feed_id", F.col("ts").alias("poll_ts")).agg(
        F.count(F.lit(1)).alias("n_changes"), F.count_distinct("rec_territory").alias("n_territories")
    )
    return per.filter(F.col("n_changes") > ch.MAX_RELEASED)


def muted_rises(spark: SparkSession, d: str) -> DataFrame:
    """Today's rises above the mark that stayed silent because the last alert was too old."""
    candidates = daily.series_from(daily.daily_polls(_polls(spark, d)), today_only=True)
    return replay_muted_rises(candidates, _t(spark, d, "alert_log"))


def alert_feed(spark: SparkSession, d: str) -> DataFrame:
    """Every alert the polling would have released, with total and sentence."""
    return alerts.alert_feed(_polls(spark, d), _t(spark, d, "alert_log"), _t(spark, d, "country_aliases"))


def alert_outbox(spark: SparkSession, d: str) -> DataFrame:
    """Released alerts routed to every enabled delivery channel, as appended to the outbox."""
    statuses = alerts.envelope(alert_feed(spark, d), _t(spark, d, "feeds"))
    rows = alerts.route(statuses, _t(spark, d, "channels"))
    return _appended(StateStore(spark, new_run_root(spark, "outbox")), "outbox", rows)


def outbox_by_channel(spark: SparkSession, d: str) -> DataFrame:
    """Per delivery channel and UTC day, the outbox rows written, to watch delivery volume."""
    return alert_outbox(spark, d).groupBy("channel", src.utc_date(F.col("poll_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def late_edits(spark: SparkSession, d: str) -> DataFrame:
    """Changes to earlier dates between consecutive daily polls."""
    return reports.late_edits(_polls(spark, d))


def downward_corrections(spark: SparkSession, d: str) -> DataFrame:
    """Values that fell between consecutive daily polls."""
    return reports.downward_corrections(_polls(spark, d))


# --- state tables, the polling cycle and streams ---------------------------------


def _dimensions(spark: SparkSession, d: str) -> Dimensions:
    return Dimensions(_t(spark, d, "feeds"), _t(spark, d, "country_aliases"), _t(spark, d, "channels"))


def _seeded_store(spark: SparkSession, d: str, name: str, root: str | None = None, names: list[str] | None = None) -> StateStore:
    """The state tables under ``root``, by default a fresh folder; those absent are created from the given tables."""
    store = StateStore(spark, root or new_run_root(spark, name))
    seeds = {table: _t(spark, d, table) for table in LOGS}
    if names:
        store.create_missing(seeds, names)
    else:
        create_state(store, seeds)
    return store


def typed_tables(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Create the state tables that are absent from the given ones and report rows and bad rows as read back.

    Tables already under ``root`` stay as they are. Evaluating the report fails
    when any required column holds a null.
    """
    store = _seeded_store(spark, d, "typed-tables", root)
    return fail_on_bad_rows(required_nulls_report({name: store.read(name) for name in LOGS}))


def compact_state(spark: SparkSession, d: str, root: str | None = None) -> DataFrame:
    """Merge the many small writes of the alert log and both histories; returns the rows and feeds per day read back."""
    store = _seeded_store(spark, d, "compact-state", root, LOGS)
    store.compact(LOGS)
    per_day = [
        store.read(name).groupBy(F.lit(name).alias("table_name"), src.utc_date(F.col("ts")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("feed_id").alias("n_feeds"))
        for name in LOGS
    ]
    return reduce(DataFrame.unionByName, per_day)


def poll_cycle(spark: SparkSession, d: str) -> DataFrame:
    """One polling cycle over each feed's newest polls, writing every state table.

    Returns the outbox rows the cycle appended.
    """
    store = _seeded_store(spark, d, "poll-cycle")
    return run_poll_cycle(spark, _polls(spark, d), store, _dimensions(spark, d))


def _streamed(spark: SparkSession, d: str, name: str) -> StateStore:
    store = _seeded_store(spark, d, name)
    run_until_caught_up(
        spark, src.table_pattern(d, "sheet_polls"), store, _dimensions(spark, d), f"{store.root}/_checkpoint"
    )
    return store


def poll_stream(spark: SparkSession, d: str) -> DataFrame:
    """The outbox written by polling the landed responses as a stream."""
    store = _streamed(spark, d, "poll-stream")
    return store.read("outbox", before_batch=None).filter("batch_id >= 0").drop("batch_id")


def alert_stream(spark: SparkSession, d: str) -> DataFrame:
    """Changes logged by polling the landed responses as a stream."""
    store = _streamed(spark, d, "alert-stream")
    return store.read("alert_log").filter("batch_id >= 0").select(
        "feed_id", "ts", "rec_dt", "rec_territory", "rec_value", "released"
    )


def revision_stream(spark: SparkSession, d: str) -> DataFrame:
    """Daily tuples emitted the first time they appear in the stream of polls."""
    store = _streamed(spark, d, "revision-stream")
    return store.read("daily_history").filter("batch_id >= 0").select(
        "feed_id", "ts", "rec_dt", "rec_territory", "rec_value"
    )


def new_summary_history(store: StateStore) -> DataFrame:
    """Summary tuples that polling added to those it was given, with the earliest time found for each."""
    history = store.read("summary_history")
    found = first_seen(history.filter("batch_id >= 0").select(*SUMMARY_TUPLE, F.col("ts").alias("poll_ts")), SUMMARY_TUPLE)
    return unseen(found, history.filter("batch_id < 0"), SUMMARY_TUPLE).select("feed_id", "ts", "rec_territory", *MEASURES)


def summary_revision_stream(spark: SparkSession, d: str) -> DataFrame:
    """Summary tuples emitted the first time they appear in the stream of polls."""
    return new_summary_history(_streamed(spark, d, "summary-revision-stream"))


def territory_churn(spark: SparkSession, d: str) -> DataFrame:
    """Territories added to or removed from each feed's daily grid between consecutive polls."""
    p = _polls(spark, d)
    return reports.territory_churn(daily.daily_series(p), p)


def blind_feeds(spark: SparkSession, d: str) -> DataFrame:
    """Feeds that can't alert, as the columns read from their newest daily grid lack the current day."""
    return reports.blind_feeds(_polls(spark, d))


def reporting_triangle(spark: SparkSession, d: str) -> DataFrame:
    """Each date's count at the end of every polled day since, to correct late reporting."""
    return reports.reporting_triangle(_polls(spark, d))


def country_daily(spark: SparkSession, d: str) -> DataFrame:
    """One daily series per country over all feeds, and how far the feeds disagree."""
    return reports.country_daily(_latest_daily(spark, d), _t(spark, d, "country_aliases"))


def retracted_alerts(spark: SparkSession, d: str) -> DataFrame:
    """Announced counts, logged or replayed, that the newest grids no longer support."""
    columns = ["feed_id", "rec_dt", "rec_territory", "rec_value"]
    announced = _t(spark, d, "alert_log").select(*columns).unionByName(_replay(spark, d).filter("released").select(*columns))
    return reports.retracted_alerts(announced, _latest_daily(spark, d), _polls(spark, d))


def alert_latency(spark: SparkSession, d: str) -> DataFrame:
    """Per alert released by the stream, the time since a poll first showed its value."""
    released = alert_stream(spark, d).filter("released")
    series = daily.series_of_keys(src.successful(_polls(spark, d), daily.DAILY), released)
    return reports.alert_latency(released, series, _t(spark, d, "daily_history"))


def value_timeline(spark: SparkSession, d: str) -> DataFrame:
    """What each count was and when, so that a sheet can be read as of any past time."""
    return history.value_timeline(_polls(spark, d))


def poll_archive(spark: SparkSession, d: str) -> DataFrame:
    """Sheet rows of all polls, archived without storing unchanged ones again, as read back."""
    folder = new_run_root(spark, "poll-archive")
    history.archive_polls(_polls(spark, d), folder)
    return history.archived_rows(spark, folder)


def outbreak_signals(spark: SparkSession, d: str) -> DataFrame:
    """Days on which a territory's count stood far above its own recent level."""
    return outlook.outbreak_signals(_polls(spark, d))


def nowcast(spark: SparkSession, d: str) -> DataFrame:
    """What the newest counts will come to once late reports are in."""
    return outlook.nowcast(_polls(spark, d))


def alert_rule_backtest(spark: SparkSession, d: str) -> DataFrame:
    """Alerts sent and missed under the follow-up rule, under a cooldown and without either."""
    return reports.alert_rule_backtest(_polls(spark, d), _t(spark, d, "alert_log"))
