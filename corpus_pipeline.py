"""From raw documents to packed training sequences, stage by stage.

Quality rules drop poor documents, near copies shrink to one document each, personal data
is blanked out, sources are mixed to their weights, and the result is packed. Each stage
is a function of (spark, docs, folder); what it returns is written and read again as the
next one's documents. All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import mixing, packing, personal_data, quality_rules, simhash
from ledgerlens.llm.common import stored
from ledgerlens.llm.queries import word_tokenizer
from ledgerlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, with cutoffs proven on the folder's labels."""
    measured = stored(quality_rules.measure(docs), "pipeline-measured")
    cutoffs = quality_rules.choose_cutoffs(measured, read_table(spark, folder, "labels"))
    return quality_rules.judge(measured, cutoffs).where("kept").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row, that of the smallest id, of each group of near copies.

    Rows are told apart by a number of their own, so one stays of repeated rows and of copies
    without an id, and different texts under one id stay both.
    """
    order = F.struct(F.col("doc_id").isNull(), "doc_id")
    numbered = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "pipeline-numbered")
    found = stored(simhash.near_copies(numbered.select("row", "doc.text"), key="row", shingle_words=3, max_distance=2), "pipeline-copies")
    ranked = found.join(numbered.select(F.col("row").alias("id"), "doc.doc_id"), "id")
    kept = ranked.groupBy("component_id").agg(F.min_by("id", F.struct(order, "id")).alias("row"))
    return numbered.join(kept, "row", "left_semi").select("doc.*")


def blank_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    blanked = docs.withColumn("text", personal_data.redacted(docs["text"]))
    return blanked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, rarer sources up to one and a half times, in mixed order."""
    mixed = mixing.mix(docs, mixing.plan(docs, max_repeats=1.5))
    return mixed.repartitionByRange("slot").sortWithinPartitions("slot").select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents, with their token ids, in sequences of at most 4096 tokens."""
    return packing.pack(docs, word_tokenizer())


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("personal data", blank_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
