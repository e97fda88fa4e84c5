"""Corpus jobs over the ``documents``, ``pages`` and ``embeddings`` tables of one folder.

Each job takes (spark, base_dir), applies one operator of this package to its whole table
and returns one row per document, piece, page or neighbour.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundweave.llm import (byte_bpe, clusters, jaccard, language, licenses, merkle, neighbours, packing, pii,
                           quality, sharding, simhash, warc)
from fundweave.session import run_dir
from fundweave.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id of its near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, base_dir, "documents"))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and slot; the eight shards hold nearly equal numbers of bytes."""
    placed = sharding.balanced_shards(read_table(spark, base_dir, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def personal_data_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, positions and a digest of the positions of personal data in every document."""
    found = read_table(spark, base_dir, "documents").select(
        "doc_id", pii.personal_spans("text").alias("found"))
    counts = [F.size(F.filter("found", _is_kind(kind))).cast("long").alias(f"n_{kind}")
              for kind in pii.BASE_KINDS]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("found", _is_kind(*pii.BASE_KINDS))
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def _is_kind(*kinds: str):
    return lambda span: span["kind"].isin(*kinds)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    docs = read_table(spark, base_dir, "documents")
    report = docs.select("doc_id", quality.repetition("text").alias("report"))
    return report.select("doc_id", *(f"report.{name}" for name in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "dup_line_share", "dup_ngram_share")))


def pack_document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"),
                                  tokenizer_file("word_bpe_49k.json"), length=2048)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones.

    The quarter whose ids hash to remainder 2 is held out, to measure the predictions.
    """
    docs = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"),
                        language.detect_language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"),
                        F.col("found.score").alias("score"))


def document_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number and digest of every document's byte-level BPE ids, and of their decoded bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoded = byte_bpe.encode_texts(read_table(spark, base_dir, "documents"), ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids("ids", ranks), 256).alias("decoded_sha256"))


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every page to web archives in the shared folder, then list what they hold."""
    folder = run_dir(spark, "archives")
    warc.write_archives(read_table(spark, base_dir, "pages"), folder)
    stored = warc.read_archives(spark.read.format("binaryFile").load(folder))

    def page_of(name):
        return F.split(name, ":")[2].cast("long")

    return stored.select(page_of("record_id").alias("page_id"), "payload_bytes", "payload_digest",
                         "record_type", page_of("refers_to").alias("refers_to"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest_vectors(read_table(spark, base_dir, "embeddings"), "vec_id % 50 = 0")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every license notice in the documents, with the words in which it departs from the known one."""
    return licenses.scan_licenses(read_table(spark, base_dir, "documents"))


def overlapping_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's number of distinct shingles and the smallest id of its group of overlapping texts."""
    return jaccard.similar_text_groups(read_table(spark, base_dir, "documents"))


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components, after ten rounds over eight centroids."""
    return clusters.cluster_vectors(read_table(spark, base_dir, "embeddings"))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in a Merkle manifest by language, and a check of the manifest.

    To show that changes are noticed, the A-Z of a third of the texts is lower-cased before
    their leaves are checked against the root.
    """
    docs = read_table(spark, base_dir, "documents")

    def leaf(text):
        return merkle.leaf_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)

    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"),
                         leaf(F.when(changed, merkle.lower_ascii("text")).otherwise(F.col("text"))).alias("checked"))
    listed = merkle.manifest(leaves, "lang", "doc_id")
    return listed.select("doc_id", "leaf", "subroot", "root", merkle.witness_digest("witness").alias("proof_sha256"),
                         merkle.folded("checked", "witness").alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
