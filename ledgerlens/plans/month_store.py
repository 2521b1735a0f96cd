"""A table stored by month whose readers always see one whole version.

A change writes the new content of the months it touches to a folder of its own and leaves
all else as it is. Then it publishes a version: one small file that names, for every month, the
folder that holds it. A version counts from the moment when that file is complete, so whoever
reads meanwhile, or after a stop at any step, gets the version before, whole. Earlier versions
stay readable. One writer at a time.

Layout below the store's path:
  data/<run>/part=<month>   - the content of one month, with its `month` column
  versions/<number>-<run>   - a version: rows of (month, folder), and one of (null, note)
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.folders import folder_names, path_exists


@dataclass
class Version:
    """A version's number, the folder of each month, and what its writer noted with it."""

    number: int
    folders: dict[str, str]
    note: dict


class MonthStore:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        """`schema` is that of the rows, without `month`."""
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = T.StructType([*schema.fields, T.StructField("month", T.StringType())])

    def versions(self) -> dict[int, str]:
        """The published versions by number, with their folders."""
        names = [n for n in folder_names(self.spark, f"{self.path}/versions") if path_exists(self.spark, f"{self.path}/versions/{n}/_SUCCESS")]
        return {int(n.split("-")[0]): n for n in names}

    def version(self, number: int | None = None) -> Version | None:
        """One version, the newest by default; none if nothing was published."""
        known = self.versions()
        if number is None:
            number = max(known, default=-1)
        if number not in known:
            return None
        rows = self.spark.read.schema("month string, value string").parquet(f"{self.path}/versions/{known[number]}").collect()
        return Version(number, {r.month: r.value for r in rows if r.month is not None}, json.loads(next(r.value for r in rows if r.month is None)))

    def read(self, version: Version | None, months: list[str] | None = None) -> DataFrame:
        """The rows of a version, or only of some `months`; no other month's files are opened."""
        folders = version.folders if version else {}
        paths = [f for m, f in sorted(folders.items()) if months is None or m in months]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def stage(self, rows: DataFrame, months: list[str] | None, before: Version | None) -> Version:
        """Writes `rows` as the new content of `months` (all, if null); nobody sees it before `publish`."""
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        rows.select(*self.schema.names).withColumn("part", F.col("month")).hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        written = {n.removeprefix("part="): f"{folder}/{n}" for n in folder_names(self.spark, folder) if n.startswith("part=")}
        kept = {m: f for m, f in (before.folders if before else {}).items() if months is not None and m not in months}
        return Version(before.number + 1 if before else 0, kept | written, {})

    def publish(self, staged: Version, note: dict) -> Version:
        """Makes a staged version the newest."""
        rows = [*staged.folders.items(), (None, json.dumps(note))]
        self.spark.createDataFrame(rows, "month string, value string").coalesce(1).write.parquet(
            f"{self.path}/versions/{staged.number:08d}-{uuid.uuid4().hex[:8]}")
        return Version(staged.number, staged.folders, note)
