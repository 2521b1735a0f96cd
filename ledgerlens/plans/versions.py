"""Publishing each refresh batch as a new version of the payments table.

A version differs from the one before it only on the days that its batch replaces. So every
line is stored once, with the version that it came with, and which lines a version holds
follows from the batches' windows: on each day, those of the last version that replaced it.
All batches given at once are therefore published in the same few steps, however many they are.

Layout below the table's path, a folder for each run that published versions:
  runs/<run>/lines     - the lines that came with the run's versions
  runs/<run>/versions  - a row per version, with its batch; written last

A run's versions count from the moment when its `versions` folder is complete, so whoever reads
meanwhile, or after a stop at any step, gets the version before, whole. One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from ..sources.folders import folder_names, path_exists
from .context import stored
from .refresh import batch_order, batch_windows, in_window

_LINES = ", ".join(["version long", *[f"{f.name} {f.dataType.simpleString()}" for f in LEDGER_SCHEMA]])
_VERSIONS = "version long, batch_id long, window_start date, window_end date, landed_at timestamp"


class VersionStore:
    """Lines and versions as runs published them; see the layout above."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = f"{path.rstrip('/')}/runs"

    def _read(self, name: str, schema: str) -> DataFrame:
        runs = [r for r in folder_names(self.spark, self.path) if path_exists(self.spark, f"{self.path}/{r}/versions/_SUCCESS")]
        if not runs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/{r}/{name}" for r in runs])

    def lines(self) -> DataFrame:
        """Every published line, with the version that it came with."""
        return self._read("lines", _LINES)

    def table(self) -> DataFrame:
        """The published versions with their batches; version 0 has none."""
        return self._read("versions", _VERSIONS)

    def versions(self) -> list[int]:
        return sorted(r.version for r in self.table().select("version").collect())

    def stage(self, lines: DataFrame) -> str:
        """Writes the lines of a new run, whose name it returns; nobody sees them before `publish`."""
        run = uuid.uuid4().hex
        typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA]
        lines.select(F.col("version").cast("long").alias("version"), *typed).write.parquet(f"{self.path}/{run}/lines")
        return run

    def publish(self, run: str, versions: DataFrame) -> None:
        """Makes all versions of a staged run count at once."""
        versions.coalesce(1).write.parquet(f"{self.path}/{run}/versions")


def replaced_by(versions: DataFrame) -> DataFrame:
    """The days that each version replaced: day, version, its batch_id and landed_at, and `before`, the version whose lines it replaced.

    A batch that landed before one already applied leaves that one's days alone.
    """
    earlier = Window.partitionBy("day").orderBy("version")
    covered = versions.where("window_start <= window_end").select(
        F.explode(F.sequence("window_start", "window_end")).alias("day"), "version", "batch_id", "landed_at", F.struct("landed_at", "batch_id").alias("key"))
    newest = covered.withColumn("newest", F.max("key").over(earlier.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return newest.where(F.col("key") == F.col("newest")).select(
        "day", "version", "batch_id", "landed_at", F.coalesce(F.lag("version").over(earlier), F.lit(0)).alias("before"))


class VersionedLedger:
    """The payments table as a store in which every batch makes one version.

    Version 0 is the table as first given. Versions name the batches applied so far, so a
    run that was stopped goes on after the last whole version and repeats none.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.store = VersionStore(spark, path)

    def initialise(self, payments: DataFrame) -> None:
        """Publishes version 0 unless there is one."""
        if not self.store.versions():
            run = self.store.stage(payments.select(F.lit(0).alias("version"), *LEDGER_COLUMNS))
            self.store.publish(run, self.spark.createDataFrame([(0, None, None, None, None)], _VERSIONS))

    def table(self, version: int | None = None) -> DataFrame:
        """The whole table in its newest or any earlier version."""
        known = self.store.versions()
        if not known or version is not None and version not in known:
            raise ValueError(f"no version {'' if version is None else version}")
        number = known[-1] if version is None else version
        last = replaced_by(self.store.table().where(F.col("version") <= number)).groupBy("day").agg(F.max("version").alias("last"))
        lines = self.store.lines().join(stored(last, "version-days"), F.col("payment_date") == F.col("day"), "left")
        return lines.where(F.col("version") == F.coalesce("last", F.lit(0))).select(*LEDGER_COLUMNS)

    def publish(self, batches: DataFrame) -> list[int]:
        """Publishes a version for each batch not applied yet, in landing order; returns their numbers."""
        known, newest = self.store.table(), self.store.versions()[-1]
        batches = batches.withColumns({f.name: F.col(f.name).cast(f.dataType) for f in known.schema if f.name != "version"})
        due = batch_windows(batches).join(known.select("batch_id"), "batch_id", "left_anti")
        new = stored(batch_order(due).select((F.col("rank") + newest).cast("long").alias("version"), *known.columns[1:]), "new-versions")
        made = sorted(r.version for r in new.select("version").collect())
        if made:
            days = stored(replaced_by(known.union(new)).where(F.col("version") > newest).drop("before"), "new-version-days")
            placed = batches.where(in_window()).withColumn("day", F.col("payment_date"))
            self.store.publish(self.store.stage(placed.join(days, ["day", "batch_id", "landed_at"])), new)
        return made

    def changes(self) -> DataFrame:
        """Per version from 1 on, the distinct lines whose number of copies differs from the version before.

        Columns version, batch_id, those of a line, and copies_change.
        """
        versions, lines = self.store.table(), self.store.lines()
        days = stored(replaced_by(versions).select("day", F.col("version").alias("by"), "before"), "version-days")
        added = lines.where("version > 0").withColumn("copies", F.lit(1))
        gone = lines.join(days, (F.col("payment_date") == F.col("day")) & (F.col("version") == F.col("before")))
        removed = gone.select(F.col("by").alias("version"), *LEDGER_COLUMNS, F.lit(-1).alias("copies"))
        counted = added.union(removed).groupBy("version", *LEDGER_COLUMNS).agg(F.sum("copies").cast("long").alias("copies_change"))
        return counted.where("copies_change <> 0").join(versions.select("version", "batch_id"), "version").select(
            "version", "batch_id", *LEDGER_COLUMNS, "copies_change")
