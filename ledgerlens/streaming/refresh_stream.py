"""Keeping the payments table current from refresh batches read as a file stream.

Refresh lines land as Parquet files in a folder. Each micro-batch's rows are staged
under the state folder (keyed by micro-batch id, so a replayed micro-batch replaces
its own rows), and a refresh batch is applied once all its rows have arrived: when a
row of a later-landed batch has been seen, or when the stream has delivered everything.
Batches are applied by `LedgerRefresher`, which records them, so a restart never applies
one twice; the stream's checkpoint records which files were read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.refresh import LedgerRefresher

REFRESH_LINE_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("window_start", T.DateType()),
        T.StructField("window_end", T.DateType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("payment_date", T.DateType()),
        T.StructField("buyer", T.StringType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("amount", T.StringType()),
    ]
)


@dataclass
class RefreshStream:
    spark: SparkSession
    source_path: str
    refresher: LedgerRefresher
    checkpoint_path: str
    files_per_trigger: int | None = None

    @property
    def arrived_path(self) -> str:
        return f"{self.refresher.state_path}/arrived"

    def arrived(self) -> DataFrame | None:
        if not self.refresher._exists(self.arrived_path):
            return None
        schema = T.StructType([*REFRESH_LINE_SCHEMA.fields, T.StructField("micro_batch", T.LongType())])
        return self.spark.read.schema(schema).parquet(self.arrived_path)

    def _apply_complete(self, final: bool) -> None:
        rows = self.arrived()
        if rows is None:
            return
        if not final:
            newest = rows.agg(F.max("landed_at")).first()[0]
            if newest is None:
                return
            rows = rows.where(F.col("landed_at") < F.lit(newest))
        self.refresher.apply(rows.drop("micro_batch"))

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        staged = batch.withColumn("micro_batch", F.lit(batch_id).cast("long"))
        staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("micro_batch").parquet(
            self.arrived_path
        )
        self._apply_complete(final=False)

    def run_available(self) -> DataFrame:
        """Read every file available now, apply complete batches, then the rest; return the table."""
        reader = self.spark.readStream.schema(REFRESH_LINE_SCHEMA)
        if self.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        query = (
            reader.parquet(self.source_path)
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        self._apply_complete(final=True)
        return self.refresher.table()
