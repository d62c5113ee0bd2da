"""State tables: what jobs write is what they return, whatever the shape of the landed table."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from sheetpulse.plans import catalog, daily
from sheetpulse.schemas import LANDING_KEY
from sheetpulse.sources import polls as src
from sheetpulse.sources import state
from sheetpulse.sources.state import StateStore, new_run_root


def rows(df):
    return sorted(map(str, df.collect()))


def test_stream_reads_a_folder_of_parts_like_a_single_file(spark, sf001, tmp_path):
    few = src.read_polls(spark, src.table_path(sf001, "sheet_polls")).orderBy("poll_ts", "feed_id", "tab").limit(12)
    for shape in ("file", "folder"):
        few.coalesce(1).write.parquet(str(tmp_path / shape / "written"))
    (tmp_path / "folder" / "written").rename(tmp_path / "folder" / "sheet_polls.parquet")
    part = next((tmp_path / "file" / "written").glob("part-*"))
    part.rename(tmp_path / "file" / "sheet_polls.parquet")
    counts = []
    for shape in ("file", "folder"):
        landed = spark.readStream.schema(few.schema).parquet(src.table_pattern(str(tmp_path / shape), "sheet_polls"))
        query = landed.writeStream.format("memory").queryName(f"landed_{shape}").trigger(availableNow=True).start()
        query.awaitTermination()
        counts.append(spark.table(f"landed_{shape}").count())
    assert counts == [12, 12]


def test_a_retried_batch_does_not_append_twice(spark, sf001):
    store = StateStore(spark, new_run_root(spark, "retry"))
    new = catalog.alert_log_append(spark, sf001)
    for _ in range(2):
        store.append("alert_log", new, 3)
    assert rows(store.read("alert_log").select(*new.columns)) == rows(new)


def test_stored_snapshot_is_the_newest_poll_of_every_feed(spark, sf001):
    assert rows(catalog.snapshot_replace_daily(spark, sf001)) == rows(catalog._latest_daily(spark, sf001))


def test_copies_are_dropped_without_grouping_the_payload(spark, odd):
    polls = src.read_polls(spark, src.table_path(odd, "sheet_polls"))
    kept = src.distinct_landings(polls)
    assert kept.count() == polls.select(*LANDING_KEY).distinct().count()
    grouped = [line for line in kept._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    assert not any("values" in line for line in grouped)


def test_no_grid_is_shuffled_once_the_table_is_larger_than_what_is_broadcast(spark, sf01):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "50KB")
    try:
        jobs = [catalog.grid_scan, catalog.daily_series, catalog._latest_daily, catalog.summary_table]
        plans = [job(spark, sf01)._jdf.queryExecution().executedPlan().toString() for job in jobs]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert all("BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan for plan in plans)


@pytest.fixture
def nothing_short_enough(spark):
    """No table is broadcast for its size, as if all were large."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_grids_stay_in_place_however_many_polls_are_left_out(spark, sf001, nothing_short_enough):
    polls = src.read_polls(spark, src.table_path(sf001, "sheet_polls"))
    handled = polls.filter("tab = 'summary'").select(*LANDING_KEY)
    fresh, keys = src.new_landings(polls, handled)
    plans = [plan_of(df) for df in (fresh, src.distinct_landings(polls), src.newest_successful(polls, "daily"))]
    assert all("BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan for plan in plans)
    assert rows(fresh.select(*LANDING_KEY)) == rows(polls.filter("tab = 'daily'").select(*LANDING_KEY).distinct()) == rows(keys.select(*LANDING_KEY))


def test_listed_polls_are_found_in_every_block_of_a_file(spark, tmp_path):
    spark.range(5000).coalesce(1).write.parquet(str(tmp_path / "ids"))
    placed = src._placed(spark.read.parquet(str(tmp_path / "ids")))
    chosen = placed.filter("id % 7 = 0 or id between 1020 and 1030")
    ids = lambda df: {r.id for r in df.select("id").collect()}
    assert ids(src.listed(placed, chosen)) == ids(chosen)
    assert ids(src.listed(placed, chosen, keep=False)) == set(range(5000)) - ids(chosen)
    assert ids(src.listed(placed, chosen.limit(0), keep=False)) == set(range(5000))


def test_grids_stay_in_place_however_many_polls_are_wanted(spark, sf001, nothing_short_enough):
    polls = daily.daily_polls(src.read_polls(spark, src.table_path(sf001, "sheet_polls")))
    wanted = polls.filter("minute(poll_ts) < 30").select("feed_id", "poll_ts")
    found = daily.polls_of(polls, wanted.union(wanted))
    assert "Exchange hashpartitioning" not in plan_of(found)
    assert rows(found.select("feed_id", "poll_ts")) == rows(wanted) and wanted.count() < polls.count()


def files(folder):
    return {str(p): p.stat().st_mtime_ns for p in Path(folder).rglob("*")}


def test_existing_tables_stay_as_they_are(spark, sf001, tmp_path):
    first, before = rows(catalog.typed_tables(spark, sf001, str(tmp_path))), files(tmp_path)
    assert rows(catalog.typed_tables(spark, sf001, str(tmp_path))) == first and files(tmp_path) == before
    spark.range(1).write.mode("overwrite").parquet(str(tmp_path / "outbox"))
    with pytest.raises(ValueError, match="outbox"):
        catalog.typed_tables(spark, sf001, str(tmp_path))


def snapshot(store):
    return {(r.feed_id, r.rec_territory) for r in store.read("latest_daily").collect()}


def test_readers_see_whole_snapshots_only(spark, tmp_path, monkeypatch):
    store = StateStore(spark, str(tmp_path))
    store.create_missing(names=["latest_daily", "snapshot_slots"])
    polls = lambda ts, *feeds: spark.createDataFrame([(f, ts) for f in feeds], "feed_id string, poll_ts long").withColumn("poll_ts", F.timestamp_seconds("poll_ts"))
    land = lambda batch, ts, names, *feeds: store.replace_snapshot(
        "latest_daily", polls(ts, *feeds).withColumn("rec_territory", F.explode(F.array(*map(F.lit, names)))), polls(ts, *feeds), batch
    )
    land(0, 10, ["A", "B"], "f", "g")
    land(1, 20, ["C"], "f")
    assert snapshot(store) == {("f", "C"), ("g", "A"), ("g", "B")}

    def stop(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as m:
        m.setattr(store, "append", stop)
        with pytest.raises(RuntimeError):
            land(2, 30, ["D", "E"], "f", "g")
    assert snapshot(store) == {("f", "C"), ("g", "A"), ("g", "B")}
    land(2, 30, ["D", "E"], "f", "g")
    store.replace_snapshot("latest_daily", polls(40, "f").limit(0).withColumn("rec_territory", F.lit("")), polls(40, "f"), 3)
    assert snapshot(store) == {("g", "D"), ("g", "E")}


def test_compaction_keeps_every_row_and_survives_a_failure(spark, sf001, tmp_path, monkeypatch):
    store = catalog._seeded_store(spark, sf001, "", str(tmp_path), catalog.LOGS)
    few = store.read("alert_log").drop("batch_id").limit(5).collect()
    for batch in range(4):
        store.append("alert_log", spark.createDataFrame(few, store.read("alert_log").drop("batch_id").schema), batch)
    read = lambda: {name: rows(StateStore(spark, str(tmp_path)).read(name).drop("batch_id")) for name in catalog.LOGS}
    before, content = read(), state.content
    with monkeypatch.context() as m:
        # The second table looks changed, so the run fails when the first one is written already.
        m.setattr(state, "content", lambda df: uuid.uuid4() if "cases" in df.columns else content(df))
        with pytest.raises(ValueError):
            store.compact(catalog.LOGS)
    assert read() == before and not store.folders
    store.compact(catalog.LOGS)
    assert read() == before and len(store.folders) == 3
    # The newest batch can still be retried, the merged ones count as earlier.
    store.append("alert_log", spark.createDataFrame(few[:1], store.read("alert_log").drop("batch_id").schema), 3)
    assert store.read("alert_log").count() == len(before["alert_log"]) - 4
    assert store.read("alert_log", before_batch=3).filter("batch_id >= 0").count() == 15
    assert len(list(Path(store.path("alert_log")).rglob("part-*"))) <= 3


def test_grids_that_differ_only_in_nesting_are_no_copies(spark):
    from sheetpulse.plans.reports import duplicate_landings

    # Made-up landings of one poll.
    polls = spark.createDataFrame(
        [("f", 1, "daily", [["a", "b"]], 1), ("f", 1, "daily", [["a"], ["b"]], 1)],
        "feed_id string, poll_ts long, tab string, values array<array<string>>, landed_ts long",
    ).withColumn("poll_ts", F.timestamp_seconds("poll_ts")).withColumn("landed_ts", F.timestamp_seconds("landed_ts"))
    assert [r.identical for r in duplicate_landings(polls).collect()] == [False]
