"""State tables a polling job keeps between runs, as Parquet folders under one root.

- ``daily_history``, ``summary_history``, ``alert_log``, ``outbox``,
  ``header_rejects``, ``unread_counts``, ``handled_polls``: append-only,
  partitioned by ``batch_id``. A retried batch overwrites its own partition, so
  it never appends twice; a batch reads state only from earlier batches.
- ``alert_marks``: per batch and daily key, the largest value logged and the time
  of the last alert, partitioned by date, so that a batch reads its own days only.
- ``latest_daily``, ``latest_summary``: each feed's newest snapshot. A feed has
  two slots. A new snapshot is written to the slot not in use, and only then
  does ``snapshot_slots`` name it, in one small write, so readers never see half
  a snapshot. Feeds whose newest poll has no rows have none.

``compact`` merges the small writes of many batches into few files. It writes
a table anew, compares it with the old one and then names it in ``versions``,
again in one write; the old files stay, for readers that still use them.

The root must be a shared folder on a cluster (by default under the
session's ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from sheetpulse import schemas as S

SEED_BATCH = -1


def _with(schema: StructType, *fields: StructField) -> StructType:
    return StructType(list(schema.fields) + list(fields))


BATCH = StructField("batch_id", LongType())
SLOT = StructField("slot", IntegerType())

STATE_SCHEMAS = {
    "latest_daily": _with(S.DAILY_SNAPSHOT, SLOT),
    "latest_summary": _with(S.SUMMARY_SNAPSHOT, SLOT),
    "snapshot_slots": StructType(
        [StructField("table_name", StringType()), StructField("feed_id", StringType()),
         StructField("poll_ts", TimestampType()), SLOT, BATCH]
    ),
    "daily_history": _with(S.DAILY_HISTORY, BATCH),
    "summary_history": _with(S.SUMMARY_HISTORY, BATCH),
    "alert_log": _with(S.ALERT_LOG, StructField("released", BooleanType()), BATCH),
    "alert_marks": _with(S.ALERT_LOG, BATCH),
    "outbox": _with(S.OUTBOX, BATCH),
    "header_rejects": _with(S.HEADER_REJECTS, BATCH),
    "unread_counts": _with(S.UNREAD_COUNTS, BATCH),
    "handled_polls": StructType(
        [StructField("feed_id", StringType()), StructField("tab", StringType()),
         StructField("poll_ts", TimestampType()), StructField("ok", BooleanType()), BATCH]
    ),
}
SNAPSHOTS = {"latest_daily", "latest_summary"}
#: All but the alert marks, which are made from the alert log.
GIVEN_TABLES = tuple(name for name in STATE_SCHEMAS if name != "alert_marks")
VERSIONS = "table_name string, version int, folder string"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder; on a
    cluster a missing setting is an error, never a machine-local folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a shared folder for state and checkpoints")
    root = tempfile.mkdtemp(prefix="sheetpulse-")
    sc.setCheckpointDir(root)
    return root


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's state under the checkpoint root."""
    return f"{checkpoint_root(spark)}/sheetpulse/{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a fresh folder and read back.

    Later steps then share one run of the work behind them, and the planner knows their size.
    """
    folder = new_run_root(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.parquet(folder)


class StateStore:
    """The state tables of one deployment under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.folders = self._folders()

    def _folders(self) -> dict[str, str]:
        """Folder of every compacted table; the others are in folders of their own name."""
        try:
            rows = self.spark.read.schema(VERSIONS).parquet(f"{self.root}/versions").orderBy("version").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r.table_name: r.folder for r in rows}

    def path(self, name: str) -> str:
        return f"{self.root}/{self.folders.get(name, name)}"

    def _partitions(self, name: str) -> list[str]:
        if name in ("snapshot_slots", "alert_marks"):
            return ["table_name" if name == "snapshot_slots" else "rec_dt", "batch_id"]
        return ["feed_id", "slot"] if name in SNAPSHOTS else ["batch_id"]

    def create_missing(self, seeds: dict[str, DataFrame] | None = None, names: Iterable[str] = GIVEN_TABLES) -> list[str]:
        """Create each table in ``names`` that is absent, holding its rows in ``seeds`` if there are any, as the seed batch unless they tell theirs.

        Existing tables stay as they are, but must have the declared columns and types.
        """
        made = []
        for name in names:
            schema = STATE_SCHEMAS[name]
            kinds = {f.name: f.dataType for f in schema.fields}
            try:
                found = {f.name: f.dataType for f in self.spark.read.parquet(self.path(name)).schema.fields}
            except AnalysisException as error:
                if error.getCondition() == "PATH_NOT_FOUND":
                    rows = (seeds or {}).get(name, self.spark.createDataFrame([], schema))
                    dated = name in SNAPSHOTS or "batch_id" in rows.columns
                    self._write(name, rows if dated else rows.withColumn("batch_id", F.lit(SEED_BATCH)))
                    made.append(name)
                elif error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # a table without rows has no files
                    raise
                continue
            # The types of partition columns are read off folder names.
            partitions = self._partitions(name)
            wrong = [c for c in kinds if c not in partitions and kinds[c] != found.get(c)]
            if wrong:
                raise ValueError(f"{self.path(name)} has other columns than declared: {', '.join(wrong)}")
        return made

    def read(self, name: str, before_batch: int | None = None) -> DataFrame:
        """A state table; for append tables optionally only batches before ``before_batch``."""
        rows = self.spark.read.schema(STATE_SCHEMAS[name]).parquet(self.path(name))
        if name in SNAPSHOTS:
            return rows.join(self._slots(name), ["feed_id", "slot", "poll_ts"], "left_semi").drop("slot")
        return rows if before_batch is None else rows.filter(F.col("batch_id") < F.lit(before_batch))

    def append(self, name: str, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as batch ``batch_id``, replacing that batch if it was written before."""
        self._write(name, rows.withColumn("batch_id", F.lit(batch_id).cast("long")))

    def _write(self, name: str, rows: DataFrame) -> None:
        """Write whole partitions, in the declared columns; missing ones are null."""
        columns = [
            (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in STATE_SCHEMAS[name].fields
        ]
        writer = rows.select(*columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self._partitions(name)).parquet(self.path(name))

    def _slots(self, name: str, before_batch: int | None = None) -> DataFrame:
        """Per feed, the slot and poll of its snapshot."""
        newest = self.read("snapshot_slots", before_batch).filter(F.col("table_name") == name).groupBy("feed_id")
        return newest.agg(F.max_by(F.struct("slot", "poll_ts"), F.struct("batch_id", "poll_ts")).alias("s")).select("feed_id", "s.*")

    def replace_snapshot(self, name: str, rows: DataFrame, polls: DataFrame, batch_id: int) -> None:
        """Replace the snapshot of every feed in ``polls`` (feed_id, poll_ts), one row each, by its ``rows``."""
        used = self._slots(name, batch_id).select("feed_id", F.col("slot").alias("used"))
        free = stored(
            polls.join(used, "feed_id", "left").select("feed_id", "poll_ts", F.coalesce(1 - F.col("used"), F.lit(0)).alias("slot")), "free-slots"
        )
        self._write(name, rows.join(free, ["feed_id", "poll_ts"]))
        self.append("snapshot_slots", free.withColumn("table_name", F.lit(name)), batch_id)

    def compact(self, names: list[str]) -> None:
        """Merge the batches of append tables into few files, without changing a row; readers switch at once, when all is written.

        Not to be run while a batch is being written. The newest batch keeps a
        partition of its own, as it may still be retried; older ones, but for
        the seed, are merged under the number before it. A run that fails
        leaves every table as it was.
        """
        written = []
        for name in names:
            old = self.read(name)
            newest = old.agg(F.max("batch_id")).first()[0]
            if newest is None:
                continue
            merged = F.when(F.col("batch_id").isin(SEED_BATCH, newest), F.col("batch_id")).otherwise(F.lit(newest) - 1)
            folder = f"{name}-{uuid.uuid4().hex}"
            old.withColumn("batch_id", merged).hint("rebalance", "batch_id").write.partitionBy("batch_id").parquet(f"{self.root}/{folder}")
            back = self.spark.read.schema(STATE_SCHEMAS[name]).parquet(f"{self.root}/{folder}")
            if content(old.drop("batch_id")) != content(back.drop("batch_id")):
                raise ValueError(f"{name} changed while it was compacted")
            written.append((name, folder))
        version = 1 + (self.spark.read.schema(VERSIONS).parquet(f"{self.root}/versions").count() if self.folders else 0)
        rows = [(name, version + i, folder) for i, (name, folder) in enumerate(written)]
        self.spark.createDataFrame(rows, VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        self.folders = self._folders()


def content(rows: DataFrame) -> tuple:
    """Row count and checksums that are equal for equal rows in any order, repeats counted."""
    # Hashes skip nulls, so where they are is hashed as well.
    row = [*rows.columns, *[F.col(c).isNull() for c in rows.columns]]
    halves = lambda h: [F.sum(F.shiftright(h, 32)), F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF)))]
    return tuple(rows.agg(F.count(F.lit(1)), *halves(F.xxhash64(*row)), *halves(F.xxhash64(F.lit(1), *row))).first())


def required_nulls_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Row counts and rows with a null in a required column, per named table.

    Required everywhere: ``rec_dt`` and ``rec_territory`` where present, and
    the six summary measures; ``rec_value`` may be null.
    """
    parts = []
    for name, df in tables.items():
        required = [c for c in ["rec_dt", "rec_territory", *S.MEASURES] if c in df.columns]
        bad = F.lit(False)
        for c in required:
            bad = bad | F.col(c).isNull()
        parts.append(df.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(bad, 1)).alias("bad_rows"),
        ))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def fail_on_bad_rows(report: DataFrame) -> DataFrame:
    """The report, failing the job that evaluates it when any table has bad rows."""
    guard = F.when(
        F.col("bad_rows") > 0,
        F.raise_error(F.concat(F.lit("nulls in required columns of "), F.col("table_name"))),
    ).otherwise(F.lit(True))
    return report.filter(guard.cast("boolean"))
