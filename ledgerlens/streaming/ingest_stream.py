"""Loading export files as they land, as a file stream into the payments table.

Landed files arrive as Parquet rows of (file_path, modified_at, length, content_type,
request_id, content) in a folder, or as raw files read with the `binaryFile` source.
Each micro-batch's files are opened, and their lines written under
`month=<yyyy-MM>/micro_batch=<id>`: a replayed micro-batch overwrites only its own
partitions, and the stream's checkpoint keeps any file from being loaded twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.ingest import month_of
from ..schema import LEDGER_COLUMNS
from ..sources import landing

EXPORT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


@dataclass
class ExportStream:
    spark: SparkSession
    source_path: str
    table_path: str
    rejects_path: str
    checkpoint_path: str
    files_per_trigger: int | None = None

    def _on_batch(self, files: DataFrame, batch_id: int) -> None:
        facts = landing.examine_files(files).persist()
        try:
            lines = month_of(landing.parsed_lines(facts)).select(*LEDGER_COLUMNS, "month")
            (
                lines.withColumn("micro_batch", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("month", "micro_batch")
                .parquet(self.table_path)
            )
            (
                landing.rejected_rows(facts)
                .withColumn("micro_batch", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("micro_batch")
                .parquet(self.rejects_path)
            )
        finally:
            facts.unpersist()

    def run_available(self) -> DataFrame:
        """Load every file available now and return the payments table."""
        reader = self.spark.readStream.schema(EXPORT_FILE_SCHEMA)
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
        return self.table()

    def table(self) -> DataFrame:
        return self.spark.read.parquet(self.table_path).select(*LEDGER_COLUMNS)
