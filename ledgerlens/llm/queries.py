"""Ready-to-run jobs over a folder of corpus tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.context import new_output
from ..sources.tables import read_table
from . import (
    lexical_search, licenses, mixing, packing, personal_data, pieces, quality_classifier, quality_rules, repeated_passages, simhash,
    vector_codes, vector_links, warc,
)
from .common import own_columns, stored


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the proven quality rules keep it."""
    docs = own_columns(read_table(spark, folder, "documents"), "doc_id", "text", "lang")
    measured = quality_rules.measure(docs)
    measured = stored(measured.withColumn("doc", F.struct("doc.doc_id", "doc.lang")), "quality-measures")
    cutoffs = quality_rules.choose_cutoffs(measured, read_table(spark, folder, "labels"))
    return quality_rules.judge(measured, cutoffs).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_capitals", "n_lines",
    )


def simhash_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the near copies that it belongs to."""
    found = simhash.near_copies(own_columns(read_table(spark, folder, "documents"), "doc_id", "text"))
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every use of a document in a mix whose rarer sources are repeated up to one and a half times."""
    docs = own_columns(read_table(spark, folder, "documents"), "doc_id", "text", "source")
    return mixing.mix(docs.drop("text"), mixing.plan(docs)).select("doc.doc_id", "source", "weight", "epoch", "slot")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    docs = own_columns(read_table(spark, folder, "documents"), "doc_id", "text")
    return packing.pack(docs, word_tokenizer()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def word_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    docs = own_columns(read_table(spark, folder, "documents"), "doc_id", "text")
    found = docs.select("doc_id", personal_data.spans(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that repeat an earlier document's, with their places in the original text."""
    docs = own_columns(read_table(spark, folder, "documents"), "doc_id", "text")
    return repeated_passages.repeated_passages(docs)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    return licenses.find_licenses(own_columns(read_table(spark, folder, "documents"), "doc_id", "text"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's close others of its label, and whether it stands for its group."""
    found = vector_links.near_vectors(own_columns(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "label"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as it comes back from WARC archives: its full payload's size and digest, and what it repeats."""
    path = new_output(spark, "warc")
    warc.write_archives(own_columns(read_table(spark, folder, "pages"), "page_id", "url", "html"), path)
    page = F.regexp_extract(F.col("metadata.payload").cast("string"), r"page-id: (-?\d+)", 1).try_cast("long")
    # Digests and sizes are worked out while reading, so only the metadata's payload is needed further on.
    records = warc.read_records(spark, path).withColumn("payload", F.when(F.col("type") == "metadata", F.col("payload")))
    found = stored(warc.captures(stored(records, "warc-records")).select(
        page.alias("page_id"), "response.id", "response.refers_to", F.col("response.type").alias("record_type"),
        "response.payload_digest", "response.payload_bytes"), "warc-captures")
    first = found.where("record_type = 'response'").select(
        F.col("id").alias("first_id"), F.col("page_id").alias("first_page"), F.col("payload_bytes").alias("first_bytes"))
    return found.join(first, F.col("refers_to") == F.col("first_id"), "left").select(
        "page_id", F.coalesce("first_bytes", "payload_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        F.col("first_page").alias("refers_to"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance of good quality; a fifth of the documents, by a checksum of the id, is never learned from."""
    docs = own_columns(read_table(spark, folder, "documents"), "doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    model = quality_classifier.fit(docs, read_table(spark, folder, "labels").where(fold != 0))
    return quality_classifier.score(docs, model).withColumnRenamed("id", "doc_id").select(
        "doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of piece tokens, and digests of their ids and of the text that these give back."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = own_columns(read_table(spark, folder, "documents"), "doc_id", "text")
    found = docs.select("doc_id", pieces.round_trip(F.col("text"), path).alias("found"))
    return found.select("doc_id", (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"), F.sha2("found.ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("found.text").cast("binary"), 256).alias("decoded_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as a code of 16 bytes, with the error that this brings."""
    return vector_codes.compress(own_columns(read_table(spark, folder, "embeddings"), "vec_id", "embedding", "label")).withColumnRenamed("id", "vec_id")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that best match the words of each benchmark item."""
    return lexical_search.rank(own_columns(read_table(spark, folder, "documents"), "doc_id", "text"), read_table(spark, folder, "benchmark"))
