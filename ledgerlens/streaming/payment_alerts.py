"""Alerts for unusually large payments, as refresh lines land in a folder as Parquet files.

Each new line is compared with a fixed table of usual payments, so the stream keeps no state.
The stream's checkpoint records which files were read, and the folder of alerts which of its
files belong to finished micro-batches: after a stop at any point every alert is there once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.usual_payments import unusual_payments
from .refresh_stream import REFRESH_LINE_SCHEMA

ALERT_SCHEMA = T.StructType(
    [f for f in REFRESH_LINE_SCHEMA.fields if f.name not in ("window_start", "window_end", "landed_at", "amount")]
    + [T.StructField(name, T.DoubleType()) for name in ("amount", "usual", "modified_zscore")]
)


@dataclass
class PaymentAlerts:
    spark: SparkSession
    source_path: str
    usual: DataFrame
    alerts_path: str
    checkpoint_path: str
    files_per_trigger: int | None = None

    def run_available(self) -> DataFrame:
        """Check every line available now and return all alerts so far."""
        reader = self.spark.readStream.schema(REFRESH_LINE_SCHEMA)
        if self.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        lines = reader.parquet(self.source_path)
        query = (
            unusual_payments(lines, self.usual).select(*ALERT_SCHEMA.names)
            .writeStream.format("parquet")
            .option("path", self.alerts_path)
            .option("checkpointLocation", self.checkpoint_path)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return self.alerts()

    def alerts(self) -> DataFrame:
        return self.spark.read.schema(ALERT_SCHEMA).parquet(self.alerts_path)
