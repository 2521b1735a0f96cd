"""Which buyer, vendor or category each numeric id of the export service stands for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources import landing
from .update import LIMITS


def source_id_names(requests: DataFrame, files: DataFrame) -> DataFrame:
    """One row per id that was ever requested, with the most frequent name on the lines exported for it.

    Only files of requests with an id are opened. An id without any named line has a null name.
    """
    ids = requests.select("request_id", F.inline(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(c).alias("source_id")) for d, c in LIMITS.items()]))).where("source_id is not null")
    wanted = files.join(ids, "request_id", "left_semi")
    lines = landing.parsed_lines(landing.examine_files(wanted)).groupBy("file_path", *LIMITS).agg(F.count(F.lit(1)).alias("lines"))
    exported = lines.join(files.select("file_path", "request_id"), "file_path").join(ids, "request_id")
    name = F.coalesce(*[F.when(F.col("dimension") == d, F.col(d)) for d in LIMITS])
    named = exported.groupBy("dimension", "source_id", name.alias("name")).agg(F.sum("lines").alias("lines"))
    best = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("lines"), F.col("name").alias("name"), F.col("lines").alias("lines"))))
    found = named.groupBy("dimension", "source_id").agg(best.alias("best"), F.sum("lines").alias("line_count"))
    return ids.select("dimension", "source_id").distinct().join(found, ["dimension", "source_id"], "left").select(
        "dimension", "source_id", F.col("best.name").alias("name"), F.coalesce("best.lines", F.lit(0)).cast("long").alias("name_count"),
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"))
